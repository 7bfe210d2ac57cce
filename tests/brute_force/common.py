"""Text and grouping helpers shared by the reference implementations."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace as Record

import pyarrow.parquet as pq
import regex


class Tables:
    """Lazily load and cache the Parquet tables in a directory, exposing each as an attribute."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = [
            Record(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    def stop_set(self):
        return {row.word for row in self.stop_words}

    def genre_set(self):
        return {row.phrase for row in self.genre_list}

    def searches(self, mode, table_name="search_queries"):
        return [
            query for query in getattr(self, table_name) if query.query_mode == mode
        ]


def find(pattern, text, group=0):
    match = None if text is None else regex.search(pattern, text, regex.S)
    return match and match[group]


def remove_patterns(text, *patterns):
    for pattern in patterns:
        text = None if text is None else regex.sub(pattern, "", text, flags=regex.S)
    return text


def trim(text):
    return remove_patterns(text, r"\A\p{White_Space}+", r"\p{White_Space}+\Z")


def split_words(text):
    return regex.findall(r"\P{White_Space}+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").lower())


def extract_terms(text):
    return regex.findall(r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*", (text or "").lower())


def first(*values):
    return next((value for value in values if value is not None), None)


def parse_year(text):
    return int(text) if find(r"\A[0-9]{4}\Z", text) else None


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def nulls_first_key(*values):
    return [(value is not None, value or type(value)()) for value in values]


def select_columns(rows, column_names):
    return [tuple(getattr(row, name) for name in column_names.split()) for row in rows]


@cache
def levenshtein(a, b):
    current_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, current_row = current_row, [i]
        for j, char_b in enumerate(b, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return current_row[-1]


def is_within_one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, (char_a, char_b) in enumerate(zip(a, b)) if char_a != char_b),
        min(len(a), len(b)),
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] in (b, b[1:]) or a == b[1:] or a[:2][::-1] + a[2:] == b
