"""Reference implementations for page section parsing, classification and field extraction."""

from collections import Counter
from functools import cache

import regex

from tests.brute_force.common import (
    Record,
    remove_patterns,
    find,
    first,
    group,
    select_columns,
    trim,
    split_words,
)

INFOBOX_FIELD_NAMES = "author authors editor editors genre release_date published pub_date pages birth_place".split()
LAYOUT_TEMPLATE_PATTERNS = "[cC]ite|flatlist|[uU][rR][lL]|plainlist|ill|[uU][sS][eE]|Italic|Unbulleted list|lang".split(
    "|"
)
BOLD_PATTERN = "'{3,5}.*?'{3,5}"
YEAR_PATTERN = "[0-9]{4}"


def sentence_of(text):
    lines = (text or "").split("\n")
    for index, line in enumerate(lines):
        if sentence_start := find(f"{BOLD_PATTERN}.*", line):
            candidates = (
                "".join([trim(sentence_start), *lines[index + 1 : end]])
                for end in range(index + 1, len(lines) + 1)
            )
            return find(
                rf"{BOLD_PATTERN}.*?\.",
                next((candidate for candidate in candidates if "." in candidate), None),
            )
    return None


def infobox_of(text):
    infobox = find(r"(\{\{Infobox.*?)\}\} *'''", remove_patterns(text, "\n", "<br>"), 1)
    return infobox and remove_patterns(infobox, "<.*?>.*?<.*?>") + " }"


def lead_of(text):
    line = remove_patterns(text, "\n", "<br>") or ""
    section = find(
        r"\{\{Infobox .*?={2,3}" if "{{Infobox" in line else r"\A.*?={2,3}", line
    )
    return remove_patterns(
        section,
        "<.*?>",
        *(rf"\{{\{{{name}.*?\}}\}}" for name in LAYOUT_TEMPLATE_PATTERNS),
    )


def plain_text_of(text):
    if text is None:
        return None
    text = regex.sub(
        "<[^<>]*>",
        " ",
        remove_patterns(text, "<!--.*?-->", "<ref[^>]*/>", "<ref[^>]*>.*?</ref>"),
    )
    while (stripped := remove_patterns(text, r"\{\{[^{}]*\}\}")) != text:
        text = stripped
    text = regex.sub(r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]", r"\1", text)
    return " ".join(split_words(remove_patterns(text, "'{2,}", "={2,}")))


def parse_infobox_values(infobox):
    values = {
        name: find(rf"{name} *=(.*?)[|}}]", infobox, 1) for name in INFOBOX_FIELD_NAMES
    }
    return Record(
        **values
        | {
            name: remove_patterns(values[name], r"\[\[", r"\]\]")
            for name in ("author", "editor")
        }
    )


def extract_author(values):
    return first(values.author, values.authors, values.editor, values.editors)


def extract_year(values):
    dates = (values.release_date, values.published, values.pub_date)
    return first(*(find(YEAR_PATTERN, date) for date in dates), values.pub_date)


def genre_phrase_of(sentence):
    raw_phrase = find(
        rf"{BOLD_PATTERN}(?: \(.*\))? is a ((?:\[\[)?(?:.*? ){{1,3}}(?:\]\])?by)",
        sentence,
        1,
    )
    return raw_phrase and remove_patterns(raw_phrase[:-3], r"[\[\]]").lower()


def parse_infobox_parameters(text):
    text = find(r"\{\{Infobox.*", remove_patterns(text, "<!--.*?-->")) or ""
    depth, segments = 0, [""]
    for token in regex.findall(r"\{\{|\[\[|\}\}|\]\]|.", text, regex.S):
        depth += (token in ("{{", "[[")) - (token in ("}}", "]]"))
        if depth == 0:
            pairs = [
                tuple(map(trim, segment.split("=", 1)))
                for segment in segments[1:]
                if "=" in segment
            ]
            return trim(segments[0].removeprefix("{{Infobox")), pairs
        if (token, depth) == ("|", 1):
            segments.append("")
        else:
            segments[-1] += token
    return None, []


def abstract_words_of(text):
    abstract = find(f"{BOLD_PATTERN}(.*?)==", (text or "").replace("\n", " "), 1) or ""
    cleaned = remove_patterns(abstract, "<.*?>.*?<.*?>", r"\{\{.*?\}\}").replace(
        "|", " "
    )
    return split_words(remove_patterns(cleaned, r'[\[\]#,();.:"]', "''"))


def parse_page(page, tables):
    infobox = infobox_of(page.wikitext)
    sentence = sentence_of(page.wikitext)
    values = parse_infobox_values(infobox)
    phrase = genre_phrase_of(sentence)
    in_list = phrase is not None and any(
        phrase in listed_genre for listed_genre in tables.genre_set()
    )
    rules = {
        ("book", "infobox"): find("{{Infobox book", infobox),
        ("book", "sentence"): in_list,
        ("writer", "infobox"): find("{{Infobox writer", infobox),
        ("writer", "sentence"): find(
            "(was|is) an? .* (writer|poet|novelist)", sentence
        ),
        ("other", None): True,
    }
    parsed = Record(
        **vars(page),
        box=infobox,
        sentence=sentence,
        phrase=phrase,
        in_list=in_list,
        words=[],
    )
    parsed.kind, parsed.evidence = next(
        classification for classification, matched in rules.items() if matched
    )
    parsed.author = parsed.genre = parsed.publ_year = parsed.num_pages = (
        parsed.nationality
    ) = None
    if parsed.kind == "book":
        parsed.author = (
            first(extract_author(values), find(r"by .*?\[\[(.*?)\]\]", sentence, 1))
            or None
        )
        genre = (
            find(r"is a (?:\[\[)?(.*?)by", sentence, 1)
            if values.genre == ""
            else values.genre
        )
        parsed.genre = remove_patterns(genre or None, r"[()\[\]]")
        parsed.publ_year, parsed.num_pages = (
            first(extract_year(values), find(YEAR_PATTERN, sentence)),
            values.pages,
        )
        stop_words = tables.stop_set()
        parsed.words = [
            word
            for word in abstract_words_of(page.wikitext)
            if word.lower() not in stop_words
        ]
    if parsed.kind == "writer" and (infobox is None or values.birth_place is not None):
        place = values.birth_place or find("(?:was|is) an? (.*?) ", sentence, 1)
        parsed.nationality = remove_patterns(place, ".*,", r'[\[\]#();.:"]', "''")
    return parsed


def parse_lead(page):
    lead = lead_of(page.wikitext)
    kind = next(
        (kind for kind in ("book", "writer") if "{{Infobox " + kind in (lead or "")),
        None,
    )
    book, writer = (
        parse_infobox_values(lead if kind == target_kind else None)
        for target_kind in ("book", "writer")
    )
    fields = {
        "author": extract_author(book),
        "genre": book.genre,
        "pub_year": extract_year(book),
        "pages": book.pages,
    }
    return Record(
        **vars(page),
        **fields,
        lead=lead,
        kind=kind,
        country=remove_patterns(writer.birth_place, ".*,"),
    )


@cache
def read_pages(tables):
    return [parse_page(page, tables) for page in tables.dump_pages]


@cache
def read_leads(tables):
    return [parse_lead(page) for page in tables.dump_pages]


def filter_by_kind(pages, kind):
    return [page for page in pages if page.kind == kind]


def build_word_histogram(page):
    return Counter(word.lower() for word in page.words)


def page_first_sentence(tables):
    return select_columns(read_pages(tables), "page_id sentence")


def page_infobox(tables):
    return select_columns(read_pages(tables), "page_id box")


def page_lead_section(tables):
    return select_columns(read_leads(tables), "page_id lead")


def page_plain_text(tables):
    texts = {
        page.page_id: plain_text_of(page.wikitext)
        for page in tables.dump_pages
        if page.redirect_to is None
    }
    return [
        (page_id, text, None if text is None else len(text))
        for page_id, text in texts.items()
    ]


def infobox_fields(tables):
    return [
        (page.page_id, name, value)
        for page in read_pages(tables)
        for name, value in vars(parse_infobox_values(page.box)).items()
        if value is not None
    ]


def infobox_parameters(tables):
    infoboxes = {
        page.page_id: parse_infobox_parameters(page.wikitext)
        for page in tables.dump_pages
    }
    return [
        (page_id, n, kind, *pair)
        for page_id, (kind, pairs) in infoboxes.items()
        for n, pair in enumerate(pairs, 1)
    ]


def sentence_genre_check(tables):
    pages_with_phrase = [page for page in read_pages(tables) if page.phrase is not None]
    return [
        (page.page_id, page.phrase, page.in_list, page.phrase in tables.genre_set())
        for page in pages_with_phrase
    ]


def page_classify(tables):
    return select_columns(read_pages(tables), "page_id kind evidence")


def book_fields(tables):
    return select_columns(
        filter_by_kind(read_pages(tables), "book"),
        "page_id title author genre publ_year num_pages",
    )


def book_plots(tables):
    for page in filter_by_kind(read_pages(tables), "book"):
        level, lines = None, []
        for line in page.wikitext.split("\n"):
            heading = regex.fullmatch(r"(={2,6})([^=]+)\1", trim(line))
            if level and heading and len(heading[1]) <= level:
                break
            if level:
                lines.append(line)
            elif heading and find(r"\Aplot( |\Z)", trim(heading[2]).lower()):
                level = len(heading[1])
        plot = level and plain_text_of(
            remove_patterns("\n".join(lines), r"\[\[Category:[^\[\]]*\]\]")
        )
        yield page.page_id, page.title, plot, level and len(split_words(plot))


def writer_nationality(tables):
    return select_columns(
        filter_by_kind(read_pages(tables), "writer"), "page_id title nationality"
    )


def book_abstract_words(tables):
    return [
        (page.page_id, page.words, len(page.words))
        for page in filter_by_kind(read_pages(tables), "book")
    ]


def book_word_histogram(tables):
    return [
        (page.page_id, *entry)
        for page in read_pages(tables)
        for entry in build_word_histogram(page).items()
    ]


def book_content_words(tables):
    stop_words = tables.stop_set()
    for page in filter_by_kind(read_leads(tables), "book"):
        content = remove_patterns(
            find(r"\}\}(.*?)==", lead_of(page.wikitext.replace("\n", " ")), 1),
            r"""[\[\]#,();.:"']""",
        )
        words = [
            word for word in split_words(content) if word.lower() not in stop_words
        ]
        yield (
            (page.page_id, None, None)
            if content is None
            else (page.page_id, words, len(words))
        )


def group_by_document_name(pages):
    document_pages = [
        page for page in pages if page.kind != "other" and page.title is not None
    ]
    return group(
        document_pages,
        lambda page: (page.kind, remove_patterns(page.title, "/") + ".txt"),
    )


def format_file_text(page):
    lines = {"name": page.title, "nationality": page.nationality}
    if page.kind == "book":
        counts = Counter(word.lower() for word in page.words).items()
        entries = ", ".join(
            f'"{word}": {n}' if "'" in word else f"'{word}': {n}" for word, n in counts
        )
        fields = {
            name: getattr(page, name)
            for name in ("title", "author", "genre", "publ_year", "num_pages")
        }
        lines = fields | {
            "abstract": "".join(word + " " for word in page.words),
            "histogram:": "{" + entries + "}",
        }
    body = "".join(
        f"{name} {first(value, 'none')}".replace("\n", " ") + "\n"
        for name, value in lines.items()
    )
    return f"{page.kind}\n{body}" + "plot:none\n" * (page.kind == "book")


def document_texts(tables):
    for (kind, file_name), pages in group_by_document_name(read_pages(tables)).items():
        yield f"{kind}s", file_name, format_file_text(
            max(pages, key=lambda page: page.page_id)
        )


def extract_templates(text):
    """Yield each template's name, nesting depth and whether it contains another, using pairwise span comparison."""
    spans, starts = [], []
    for bracket in regex.finditer(r"\{\{|\}\}", text):
        if bracket[0] == "{{":
            starts.append(bracket.end())
        elif starts:
            spans.append((starts.pop(), bracket.start()))
    for start, end in spans:
        depth = sum(
            other_start <= start and end <= other_end
            for other_start, other_end in spans
        )
        yield trim(find(r"[^|{}]*", text[start:])), depth, any(
            start < other_start <= end for other_start, _ in spans
        )


def template_usage(tables):
    texts = {
        page.page_id: remove_patterns(page.wikitext or "", "<!--.*?-->")
        for page in tables.dump_pages
    }
    usages = [
        (*usage, page_id)
        for page_id, text in texts.items()
        for usage in extract_templates(text)
    ]
    for name, rows in group(usages, lambda usage: usage[0]).items():
        _, depths, has_nested, page_ids = zip(*rows)
        is_layout = any(
            regex.match(pattern, name) for pattern in LAYOUT_TEMPLATE_PATTERNS
        )
        yield name, len(rows), len(set(page_ids)), len(rows) - depths.count(1), sum(
            has_nested
        ), max(depths), is_layout


def title_collisions(tables):
    for document_key, pages in group_by_document_name(read_pages(tables)).items():
        *dropped_ids, retained_id = sorted(page.page_id for page in pages)
        if dropped_ids:
            yield *document_key, len(pages), retained_id, dropped_ids, len(
                {page.title for page in pages}
            )


def field_coverage(tables):
    fields = {
        "book": ("author", "genre", "publ_year", "num_pages"),
        "writer": ("nationality",),
        "other": (),
    }
    for (kind, evidence), pages in group(
        read_pages(tables), lambda page: (page.kind, page.evidence)
    ).items():
        for field in fields[kind]:
            values = [getattr(page, field) for page in pages]
            categories = [
                [v is None, not trim(v), bool(find(r"[{}\[\]<>]", v)), True].index(True)
                for v in values
            ]
            yield kind, evidence, field, len(pages), *map(categories.count, range(4))


def extractor_disagreements(tables):
    for document, record in zip(read_pages(tables), read_leads(tables)):
        value_pairs = {"kind": (document.kind, record.kind or "other")}
        if document.kind == record.kind == "book":
            value_pairs["author"], value_pairs["genre"] = (
                document.author,
                record.author,
            ), (document.genre, record.genre)
            value_pairs["year"] = document.publ_year, record.pub_year
            value_pairs["pages"] = document.num_pages, record.pages
        for field, values in value_pairs.items():
            document_value, record_value = (
                trim(remove_patterns(value, r"[()\[\]]")) or None for value in values
            )
            if document_value != record_value:
                yield document.page_id, field, document_value, record_value


def genre_list_candidates(tables):
    unlisted_pages = [
        page
        for page in read_pages(tables)
        if page.phrase is not None and not page.in_list
    ]
    for phrase, pages in group(unlisted_pages, lambda page: page.phrase).items():
        words, n_books = phrase.split(" "), len(filter_by_kind(pages, "book"))
        if (
            n_books >= 2
            and len(words) <= 3
            and all(w != "by" and regex.fullmatch(r"[\p{L}-]+", w) for w in words)
        ):
            yield phrase, len(pages), n_books, len(pages) - n_books, min(
                page.page_id for page in pages
            )


def classifier_confusion(tables):
    labels = {
        label.page_id: label.page_kind
        for label in tables.page_labels
        if label.page_kind is not None
    }
    pairs = [
        (labels[page.page_id], page.kind)
        for page in read_pages(tables)
        if page.page_id in labels
    ]
    label_counts = Counter(label for label, _ in pairs)
    prediction_counts = Counter(kind for _, kind in pairs)
    return [
        (label, kind, n, n / label_counts[label], n / prediction_counts[kind])
        for (label, kind), n in Counter(pairs).items()
    ]
