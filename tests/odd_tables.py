"""Small input tables of edge-case rows. All names, texts and corruptions are synthetic.

A seeded generator samples from a small pool of names, which produces duplicate titles, link chains
and cycles, and data that is heavily skewed towards one author, one edited page, one user and one abstract.
"""

import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from litdex.sources.tables import SCHEMAS

NO_BREAK, LINE_SEPARATOR, NEXT_LINE, WIDE_SPACE = map(chr, (0xA0, 0x2028, 0x85, 0x3000))

WORDS = (
    "sea Sea SEA storm storms strom stor harbour harbor salt salt-mill o'er keel's The the of a an 1920 3.14 x y ab ba "
    "café CAFÉ cafe İz ΟΔΟΣ 海 海港 𝒳y snake_case end. tide, tidal timber ember amber rope ropes north none"
).split()
PEOPLE = [
    *(
        "Ana Vell",
        "Ana Vell",
        "Ana Vell",
        "Ana Vell",
        "ana vell",
        "Ana Vell (poet)",
        "Ana Vel",
        "Ana Vlel",
        "Bo Rask",
    ),
    *(
        "Bo/Rask",
        "BoRask",
        "Éda Munn",
        "Eda Munn",
        "Cy Dorn",
        "Cy Dorm",
        "Li Po",
        "Wes Tarn",
        "Wes Tarns",
        "Ulo Brae",
    ),
]
PLACES = [
    "Norland",
    "Southmark",
    "Pike Town",
    "Pike Shire",
    "Pike Vale",
    "Loop East",
    "Loop West",
    "Nowhere",
]
GENRES = [
    "sea saga",
    "sea novel",
    "saga",
    "salt-mill tale",
    "salt mill tale",
    "old sea saga",
    "ember novel",
    "-",
    "saga",
]
STOP_WORDS = ["the", "of", "a", "an", "o'er", "is", "by", "the"]
MARKUP_FRAGMENTS = [
    *"{{ }} [[ ]] { } [ ] | = == === '' ''' ''''' '''''' '".split(),
    *"< > <br> <b> </b> <ref> </ref> <ref/> <!-- --> # ( ) . , ; :".split(),
    *(
        "{{cite x}}",
        "{{illus|a={{b}}}}",
        "{{Infobox",
        "{{Infobox book",
        "{{infobox book",
        "{{Infobox writer|",
    ),
    *("&nbsp;", " is a ", " was an ", " by ", "]]by", " poet"),
    *("genre=", "genre =|", "|pages=", "num_pages = 7", "birth_place=|"),
    *(
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        " ",
        "  ",
        NO_BREAK,
        LINE_SEPARATOR,
        NEXT_LINE,
        WIDE_SPACE,
    ),
    *("\\n", "\\'", " and ", "$"),
]
XML_CORRUPTIONS = [
    ("<title>", "<title>a & "),
    ("</text>", "&nbsp;</text>"),
    ("</text>", ""),
    ("</page>", ""),
    ("</page>", "</page>junk"),
    ("</page>", "</page><page/>"),
    ("</page>", "</page> <!-- fine -->\n"),
    ("</page>", "<id>77</id><title> Second\t</title></page>"),
    ("</page>", "<revision/></page>"),
    ("</page>", "<ID>78</ID><Title>Other</Title></page>"),
    ("</text>", chr(0xFFFE) + "</text>"),
    ("</page>", "<page><id>5</id></page></page>"),
    ("<page>", '<?xml version="1.0"?>\n<page kind="x">'),
    ("<page>", '<!DOCTYPE page SYSTEM "absent.dtd" [<!ELEMENT id (#PCDATA)>]><page>'),
    ("<page>", '<page\nkind="x">'),
    ("</text>", "<!-- never closed</text>"),
    ("<ns>", "<pages/><!-- </page> --><ns>"),
    ("page>", "article>"),
    ("revision>", "version>"),
    ("<ns>0</ns><id>", "<id>x"),
    ("<ns>0</ns><id>", "<id>9999999999999999999"),
    ("<ns>0</ns><id>", "<id> +"),
    ("<revision><id>", "<revision><id>1.5"),
    ("<timestamp>", "<timestamp>soon "),
    ("Z</timestamp>", "+02:00</timestamp>"),
    ("Z</timestamp>", "</timestamp>"),
    ("</text>", "<![CDATA[</page><page><ID>&amp;]]>&amp;lt;&#233;</text>"),
]
QUERY_SYNTAX_SAMPLES = [
    *(
        '"sea storm"~2',
        '"sea sea"~1',
        '"storm sea',
        "+(sea storm) -(salt rope)",
        "sea^3 storm^0.5 -tide",
    ),
    *(
        "s?a st*m *ber",
        "+g:(saga tale)^2 +(t:sea (a: ana -vell) timber)",
        "strom~ harbour~1 x~0",
    ),
    *(
        "((((((sea))))) rope) ) -",
        "+() sea",
        "-sea",
        "salt-mill +&& snake_c*",
        "+zzz sea",
        "",
    ),
    *(
        "(^2 sea)^3 (tide",
        "isbn:sea storm~7",
        "+* -sea",
        '+"" + t:',
        "+sea^0 -(a:ana (tide))",
        '"sea sea"~ st*~1',
    ),
]
PLOT_SECTION_SAMPLES = [
    f"== Plots ==\nno\n{NO_BREAK}=== PLOT summary ===\r\na [[Category:X]]\n==== Part ====\nb\n=== Next ===\nc",
    "==Plot===\nno\n==Plot==\n==Plot==\nsecond",
    "======= Plot =======\nx == Plot ==",
    "== Plot ==",
]
START_TIME = datetime(2024, 3, 1, 22, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir, **tables):
    """Write every input table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


class EdgeCaseRowGenerator(random.Random):
    """Generate random edge-case rows for each input table."""

    def tables(self):
        return {name: list(getattr(self, name)()) for name in SCHEMAS}

    def prose(self, max_words=25):
        return " ".join(self.choices(WORDS, k=self.randint(0, max_words)))

    def noise(self, max_fragments=30):
        return "".join(
            self.choices(
                MARKUP_FRAGMENTS + WORDS[:20], k=self.randint(0, max_fragments)
            )
        )

    def mangle(self, text):
        for _ in range(self.choice([0, 0, 0, 1, 2, 6])):
            offset = self.randint(0, len(text))
            text = (
                text[:offset]
                + self.choice(MARKUP_FRAGMENTS)
                + text[offset + self.choice([0, 0, 2]) :]
            )
        return text

    def or_blank(self, text):
        return self.choices([text, None, ""], [18, 1, 1])[0]

    def linked(self, names):
        return self.choice(
            ["[[{}]]", "[[{}]]", "[[ {}|label]]", "[[{}#Life]]", "{}"]
        ).format(self.choice(names))

    def book_title(self):
        return f"Volume {self.randint(0, 45)}"

    def box(self, kind, **values):
        pad = self.choice([" ", " ", ""])
        fields = {
            name: self.choices([value, ""], [9, 1])[0]
            for name, value in values.items()
            if self.random() < 0.85
        }
        parameters = "".join(
            f"\n|{pad}{name}{pad}={pad}{value}" for name, value in fields.items()
        )
        return "{{Infobox " + kind + parameters + "\n}}\n"

    def page(self):
        kind = self.choices(["book", "writer", "place", "noise"], [5, 2, 1.5, 1])[0]
        title = (
            self.book_title()
            if kind in ("book", "noise")
            else self.choice(PEOPLE if kind == "writer" else PLACES)
        )
        genre = self.linked(
            [*GENRES, "pond tale", "pond tale", "Sea", "very long winded pond tale"]
        )
        if kind == "book":
            editors = ", ".join(
                f"[[Helper {self.randint(0, 70)}]]"
                for _ in range(self.choice([0, 0, 0, 2, 3]))
            )
            author_field = {
                self.choice(["author", "author", "authors", "editor"]): self.linked(
                    PEOPLE
                )
            }
            dates = {
                self.choice(["pub_date", "published"]): self.choice(
                    ["1921", "May 1934", "{{date|1950}}", "soon"]
                )
            }
            metadata = {
                "genre": genre,
                "pages": self.choice(["120", "1,024 pp"]),
                "preceded_by": self.linked([self.book_title()]),
            }
            infobox = self.box(
                "book",
                **({"editors": editors} if editors else author_field),
                **dates,
                **metadata,
            )
            description = f"is a {genre} by {self.linked(PEOPLE)} in 1899"
        elif kind == "writer":
            infobox = self.box(
                "writer",
                birth_place=self.linked(PLACES)
                + self.choice(["", ", [[Norland]]", ", St. Ives"]),
            )
            description = self.choice(
                ["was a Norlandic poet", "is an old novelist", "is a writer"]
            )
        else:
            place_type = "country" if title in PLACES[:2] else "town"
            infobox = self.box(place_type, subdivision_name=self.linked(PLACES))
            description = "lies north"
        intro = f"{infobox if self.random() < 0.85 else ''}'''{title}''' {description}."
        text = f"{intro} {self.prose()}<ref>x</ref>\n== Plot ==\n{self.linked(PEOPLE)}"
        return self.or_blank(title), self.or_blank(
            self.noise() if kind == "noise" else self.mangle(text)
        )

    def moment(self, max_hours):
        return START_TIME + timedelta(
            minutes=10 * self.randint(0, 6 * max_hours),
            microseconds=self.choice([0, 0, 1]),
        )

    def delay(self):
        return timedelta(minutes=self.choice([0, 0, 60, 61, 3000]))

    def with_repeats(self, rows):
        return self.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def fielded_text(self):
        values = {
            "t": WORDS,
            "a": PEOPLE,
            "g": GENRES,
            "c": PLACES,
            "kw": [*WORDS, "zzz", "sae", "harbours", "x" * 70 + "z"],
        }
        fields = self.choices([*values, "kw", "kw"], k=self.choice([1, 1, 2, 3]))
        clauses = (
            f"{field}: {' '.join(self.choices(values[field], k=self.choice([0, 1, 2, 2])))}"
            for field in fields
        )
        text = self.choice([";", ";", " ", "; ", NO_BREAK]).join(clauses)
        return self.or_blank(self.choice([text, text, text.upper(), self.mangle(text)]))

    def dump_pages(self):
        for page_id in range(-3, 220):
            namespace, (title, text) = self.choice([0] * 9 + [14]), self.page()
            yield page_id, namespace, title, None, 100 + page_id, START_TIME, None, text
        aliases = [f"Alias {i}" for i in range(30)]
        redirects = [
            *zip(aliases, [*aliases[1:], "Ana Vell"]),
            ("Li Po", "Alias 3"),
            ("Self", "Self"),
            (None, "Alias 9"),
        ]
        redirects += [("Ulo Brae", "Ring"), ("Ring", "Ulo Brae"), ("Tail", "Ring")]
        redirects += [("Cy Dorm", "Lost"), ("Far", "Cy Dorm")]
        for page_id, (title, target) in enumerate(redirects, 2**40):
            yield page_id, 0, title, target, 1, START_TIME, 7, f"#REDIRECT [[{target}]]"
        for page_id, sections in enumerate(PLOT_SECTION_SAMPLES, 2**41):
            yield page_id, 0, "Plotted", None, 1, START_TIME, 7, "{{Infobox book}}'''Plotted'''.\n" + sections

    def dump_xml(self):
        elements = []
        for i in range(120):
            title, text = self.page()
            xml = (
                f"<page><title>{escape(title or '')}</title><ns>0</ns><id>{self.randint(0, 90)}</id>\n"
                f"<revision><id>{self.randint(1, 3)}</id><timestamp>{self.moment(9):%Y-%m-%dT%H:%M:%SZ}</timestamp>"
                f'<contributor><id>8</id></contributor><text bytes="9">{escape(text or "")}</text></revision></page>'
            )
            elements.append(
                xml.replace(*XML_CORRUPTIONS[i]) if i < len(XML_CORRUPTIONS) else xml
            )
        for i, xml in enumerate(self.with_repeats([*elements, "", "text"])):
            yield i, self.choice(["a.xml", "b c.xml", "_d/e%[1].xml"]), xml

    def page_edits(self):
        rows, page = [], self.page()
        for revision_id in range(150, 330):
            is_hot_key = self.random() < 0.35
            page = page if is_hot_key and self.random() < 0.6 else self.page()
            page_id = 5 if is_hot_key else self.randint(100, 240)
            event_time = self.moment(5)
            edit_type = self.choice(
                ["create", "edit", "edit", "edit", "move", "delete"]
            )
            rows.append(
                (
                    revision_id,
                    page_id,
                    edit_type,
                    page[0],
                    event_time,
                    event_time + self.delay(),
                    None,
                    page[1],
                )
            )
        return self.with_repeats(rows)

    def book_records(self):
        for record_id in self.sample(range(-5, 500), 150):
            fields = {
                "title": self.prose(1),
                "author": " "
                + self.linked([*PEOPLE, "Bo Rask and Li Po", "none", " "]),
                "genre": ", ".join(
                    self.linked([*GENRES, "None", "(new)"])
                    for _ in range(self.randint(0, 2))
                ),
                "pub_year": self.choice(["1921", " 1929 ", "0003", "1950s", "none"]),
                "pages": "none",
                "abstract": self.prose()
                + self.choice(
                    [
                        "",
                        "",
                        "",
                        "",
                        " {{a|{{b}} c}} ",
                        " fair winds ",
                        " " + "x" * 70 + "y",
                    ]
                ),
                "nationality": self.linked([*PLACES, "None", "St. Ives\\n"]),
            }
            lines = [
                f"{name}\t{self.mangle(value)}"
                for name, value in fields.items()
                if self.random() < 0.93
            ]
            lines += self.choice([[], [], [], ["stray"], ["genre\tsaga", "", "title"]])
            yield record_id, self.or_blank(
                self.choice(["\n"] * 9 + ["\r\n"]).join(lines)
            )

    def doc_files(self):
        duplicate_abstract = "one much copied abstract about the sea"
        for file_id in range(220):
            name = self.choice(PEOPLE)
            if self.random() < 0.2:
                lines = [
                    "writer",
                    f"name {name}",
                    f"nationality {self.choice([*PLACES, 'none'])}",
                    "abstract sea",
                ]
            else:
                lines = [
                    *("book", f"title {self.prose(2)}", f"author  {name}"),
                    f"genre {' '.join(self.choices(GENRES, k=2)).title()}",
                    f"publ_year {self.choice(['1921', ' 1955', '1955?', 'none'])}",
                    f"num_pages {self.choice(['xii + 1,024', '007', '12345678901', 'none', file_id])}",
                    f"abstract {duplicate_abstract if self.random() < 0.33 else self.prose(40)}",
                ]
            yield file_id, "books", f"{name}.txt", self.or_blank(
                self.mangle("\n".join(lines))
            )

    def search_queries(self):
        def generate_boolean_query():
            return " ".join(
                self.choice(["+", "-", "", ""]) + self.choice([*WORDS, ""])
                for _ in range(self.randint(1, 3))
            )

        texts_by_mode = {
            "fielded": [
                *(self.fielded_text() for _ in range(40)),
                "g: saga" + ";kw: sea" * 70,
                "data: sea",
                "t:a:sea",
            ],
            "abstract": [
                *(self.prose(4) for _ in range(10)),
                "sea Sea storm zzz",
                "copied",
                " ",
                None,
            ],
            "writer": ["ANA", "vell ana ana", "munn éda", "zzz", None],
            "phrase": [
                *(f'"{self.prose(2)}"' for _ in range(10)),
                '"sea sea"',
                "fair winds",
                '""',
                None,
            ],
            "boolean": [
                *(generate_boolean_query() for _ in range(14)),
                "sea sea +salt-mill",
                None,
            ],
            "prefix": [
                "S*",
                " stor** ",
                "CAFÉ*",
                "海*",
                "snake_cas*",
                "%*",
                "*",
                "𝒳",
                None,
            ],
            "fuzzy": [
                "strom~",
                "HARBOUR~~",
                "x~",
                "cafe",
                "海~",
                "snack_case~",
                "asnake_cas",
                "x" * 69 + "y",
                "~",
                None,
            ],
            "syntax": [*QUERY_SYNTAX_SAMPLES, None],
        }
        rows = [
            (mode, "kw", text)
            for mode, texts in texts_by_mode.items()
            for text in texts
        ]
        rows += [
            (mode, field, "sea")
            for mode in texts_by_mode
            for field in ("g", "KW", None)
        ]
        return [(query_id, *row) for query_id, row in enumerate(rows)]

    def operator_queries(self):
        document_queries = [
            *(
                "title:sea author:vell",
                "+author:ana +sea -storm",
                "file_name:an* writers_name:rask^2",
                '"storm sea"',
            ),
            *(
                "+title:(sea storm) -author:(bo li)",
                "author:vel~1 s?a sea sea",
                "-(sea (tide)) salt-mill",
            ),
            "genre:saga",
        ]
        texts_by_mode = {
            "document": [*document_queries, *QUERY_SYNTAX_SAMPLES[:8], None],
            "fielded": [
                *(f"g: saga tale -old;kw: {text}" for text in QUERY_SYNTAX_SAMPLES),
                "a: ana;kw: sea x",
                "g: -saga",
                None,
            ],
            "syntax": [*(self.noise(6) for _ in range(30)), None],
        }
        rows = [
            (mode, "kw" if mode == "syntax" else None, text)
            for mode, texts in texts_by_mode.items()
            for text in texts
        ]
        return [(query_id, *row) for query_id, row in enumerate(rows)]

    def search_log(self):
        timestamps = [self.moment(60) for _ in range(300)]
        user_ids = self.choices([None, 1, 2, 3], [1, 6, 2, 1], k=300)
        rows = [
            (i, user_ids[i], ts, ts + self.delay(), self.fielded_text())
            for i, ts in enumerate(timestamps)
        ]
        return self.with_repeats(rows)

    def page_labels(self):
        for page_id in range(100, 240):
            yield page_id, self.choice(["book", "writer", "other", None]), self.choice(
                ["train", "test"]
            )

    def search_judgments(self):
        for judgment_id in range(500):
            grade = self.choice([0, 0, 1, 2, 3, None])
            fold = self.choice(["train", "train", "test"])
            yield judgment_id, self.choice([53, self.randint(40, 58)]), self.randint(
                150, 225
            ), grade, fold

    def stop_words(self):
        return zip(STOP_WORDS)

    def genre_list(self):
        return zip(GENRES)
