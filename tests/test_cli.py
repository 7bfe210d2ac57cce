"""Test the CLI against a synthetic dump of two books and one writer."""

import json

import pytest

from litdex.cli import main

PAGES = {
    "Salt Road": "{{Infobox book|author=[[Ana Vell]]|genre=sea saga}}'''Salt Road''' is a storm, the storm.==",
    "Keel": "{{Infobox book|author=Bo Rask|genre=saga}}'''Keel''' is the calm before a storm.==",
    "Ana Vell": "{{Infobox writer|birth_place=Pike, Norland}}'''Ana Vell''' writes.==",
}
SEARCH_QUERIES = [
    {"query_id": 1, "query_mode": "fielded", "query_text": "g: saga;kw: storm"},
    {"query_id": 2, "query_mode": "abstract", "query_text": "calm"},
]


@pytest.fixture
def litdex(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and returns stdout, or stderr for a nonzero status."""
    elements = (
        f"<page><title>{title}</title><id>{page_id}</id><revision><text>{text}</text></revision></page>\n"
        for page_id, (title, text) in enumerate(PAGES.items())
    )
    (tmp_path / "dump.xml").write_text(f"<mediawiki>\n{''.join(elements)}</mediawiki>")
    (tmp_path / "stop.txt").write_text("the\na\nis\n")
    (tmp_path / "genres.txt").write_text("sea saga\n")
    (tmp_path / "q.jsonl").write_text("\n".join(map(json.dumps, SEARCH_QUERIES)))

    def run(command, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def listing(output_dir):
    return "".join(
        part.read_text()
        for part in sorted(max(output_dir.glob("results/listing/*")).glob("part-*"))
    )


def test_fielded_chain(litdex, tmp_path):
    command = "fielded-chain --dump @dump.xml --stop-words @stop.txt --queries @q.jsonl --output @out"
    assert "No index" in litdex(f"{command} --search-only", status=1)
    litdex(command)
    assert listing(tmp_path / "out").startswith(
        "# query 1\nTITLE = Salt Road\nAUTHOR = Ana Vell\nGENRE = sea saga\nCOUNTRY = norland\n\nTITLE = Keel\n"
    )


def test_abstract_chain(litdex, tmp_path):
    litdex(
        "abstract-chain --dump @dump.xml --genres @genres.txt --stop-words @stop.txt --queries @q.jsonl --output @out"
    )
    assert listing(tmp_path / "out").startswith("# query 2\nKeel by Bo Rask ---> 0.477")


def test_extract_index_and_search_records(litdex):
    litdex("extract-records --dump @dump.xml --output @out --careful")
    litdex("index-records --records @out --stop-words @stop.txt --index @index")
    output = litdex("ask --index @index --mode operators g:saga;kw:+sto*(-calm)-calm")
    assert "Salt Road" in output and "Keel" not in output
    output = litdex("ask --index @index --mode fuzzy --field a vel~")
    assert "|vell " in output and "rask" not in output


def test_index_and_search_document_files(litdex, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "Keel.txt").write_text(
        "book\ntitle Keel\nauthor Bo Rask\nabstract calm\n"
    )
    litdex("index-documents --documents @files --index @index")
    litdex("search --mode abstract --index @index --queries @q.jsonl --output @results")
    assert listing(tmp_path) == "# query 2\nKeel by Bo Rask ---> 0.0\n"


def test_exported_documents_can_be_indexed_in_a_separate_run(litdex):
    litdex(
        "extract-documents --dump @dump.xml --genres @genres.txt --stop-words @stop.txt --output @out"
    )
    litdex("index-documents --documents @out --index @index")
    output = litdex("ask --index @index --mode document author:ra*")
    assert "Keel" in output and "Salt Road" not in output


def test_extract_index_and_search_text_files_with_leading_wildcard(litdex, tmp_path):
    litdex(
        "extract-files --dump @dump.xml --genres @genres.txt --stop-words @stop.txt --output @out"
    )
    assert sorted(file.name for file in tmp_path.glob("out/files/*/books/*")) == [
        "Keel.txt",
        "Salt Road.txt",
    ]
    litdex("index-documents --documents @out --index @index --terms unicode --trigrams")
    output = litdex("ask --index @index --mode document author:*ask")
    assert "Keel" in output and "Salt Road" not in output


def test_load_and_compact(litdex):
    litdex("load --dump @dump.xml --output @out")
    litdex("compact --output @out")
    assert json.loads(litdex("status --output @out"))["notes"] == {"n_loaded_files": 1}


def test_missing_input_fails_fast_and_reports_path(litdex, tmp_path):
    command = "fielded-chain --dump @dump.xml --stop-words @stop.txt --queries @typo.jsonl --output @out"
    assert "typo.jsonl" in litdex(command, status=1)
    assert not (tmp_path / "out").exists()
