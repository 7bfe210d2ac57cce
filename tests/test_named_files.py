"""Tests for writing one text file per row when tasks may fail or run twice. All names and texts are synthetic."""

import pyarrow as pa
import pytest

from litdex.operators.word_lists import WordList
from litdex.plans.extraction import (
    EXCLUDED_PAGES,
    TEXT_FILES_DIR,
    read_text_files,
    write_text_files,
)
from litdex.sources.named_files import (
    NamedFilesWriter,
    read_named_files,
    write_named_files,
)
from litdex.sources.store import Store
from tests.support import assert_same_rows

FILES_SCHEMA = "folder string, file_name string, file_text string"


def content(folder):
    return {
        str(path.relative_to(folder)): path.is_file() and path.read_bytes().decode()
        for path in folder.rglob("*")
    }


def make_record_batch(*names):
    return pa.record_batch(
        [["a"] * len(names), names, names], names=["folder", "file_name", "file_text"]
    )


def test_file_names_and_contents_round_trip(spark, tmp_path):
    names = [
        ".txt",
        "_SUCCESS",
        "Sea",
        "sea",
        "é",
        "a: b? [1] {2} *%20#+\\",
        "two\nlines",
        "x.gz",
        "海" * 85,
    ]
    rows = [("a", name, f"{name}\r\n😀\n" * i) for i, name in enumerate(names)]
    output_dir = tmp_path / "with space, 100%"
    write_named_files(
        spark.createDataFrame(rows, FILES_SCHEMA), str(output_dir), ["a", "unused"]
    )
    assert content(output_dir) == {"a": False, "unused": False} | {
        f"a/{name}": text for _, name, text in rows
    }
    assert_same_rows(read_named_files(spark, str(output_dir), ["a", "unused"]), rows)


def test_failed_or_duplicate_task_attempts_leave_no_files(tmp_path):
    def generate_failing_batches():
        yield make_record_batch("one", "lost")
        raise InterruptedError

    writer = NamedFilesWriter(tmp_path.as_uri(), ["a"])
    with pytest.raises(InterruptedError):
        writer.write(generate_failing_batches())
    messages = [
        writer.write(iter([make_record_batch(*names)]))
        for names in (["one", "two"], ["one", "two"], ["three"])
    ]
    assert not (tmp_path / "a").exists()
    writer.commit(messages[1:])
    assert content(tmp_path) == {
        "a": False,
        "a/one": "one",
        "a/two": "two",
        "a/three": "three",
    }


def test_job_with_invalid_file_name_writes_nothing(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("a", "fine", ""), ("a", "../escaped", "")], FILES_SCHEMA
    ).coalesce(1)
    with pytest.raises(Exception, match="No file can be written as a/../escaped"):
        write_named_files(files_df, str(tmp_path), ["a"])
    assert not (tmp_path / "a").exists() and not any(
        path.is_file() for path in tmp_path.rglob("*")
    )


def test_aborted_job_removes_only_its_own_files(tmp_path):
    (tmp_path / "mine").mkdir()
    with pytest.raises(FileExistsError):
        NamedFilesWriter(tmp_path.as_uri(), ["a", "mine"])
    writer = NamedFilesWriter(tmp_path.as_uri(), ["a"])
    writer.abort([writer.write(iter([make_record_batch("one")])), None])
    assert content(tmp_path) == {"mine": False}


def test_rerun_overwrites_files_and_reports_overlong_names(spark, tmp_path):
    def run_job(*titles):
        text = "{{Infobox book|author=Bo}}'''X''' is o'er the Sea, the sea.=="
        revision = f"<revision><text>{text}</text></revision>"
        pages = (
            f"<page><title>{title}</title><id>1</id>{revision}</page>"
            for title in titles
        )
        (tmp_path / "dump.xml").write_text("".join(pages))
        write_text_files(
            spark, str(tmp_path / "dump.xml"), word_list, word_list, output
        )

    word_list = WordList(spark.sql("VALUES ('the'), ('is')"))
    output = str(tmp_path / "out")
    run_job("Old")
    run_job("_A/B", "_A/B", "é" * 126)
    expected_text = (
        "book\ntitle _A/B\nauthor Bo \ngenre none\npubl_year none\nnum_pages none\nabstract o'er Sea sea \n"
        "histogram: {\"o'er\": 1, 'sea': 2}\nplot:none\n"
    )
    snapshot = Store(spark, output).head()
    assert read_text_files(spark, output).collect() == [
        ("books", "_AB.txt", expected_text)
    ]
    assert content(tmp_path / snapshot.folder(TEXT_FILES_DIR)) == {
        "books": False,
        "writers": False,
        "books/_AB.txt": expected_text,
    }
    assert [row.file_name for row in snapshot.read(EXCLUDED_PAGES).collect()] == [
        "é" * 126 + ".txt"
    ]
