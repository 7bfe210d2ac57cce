r"""DuckDB SQL equivalents of the page queries. In regex patterns, ``\x27`` matches an apostrophe."""

from litdex.queries.sql_text import statement

PAGE_FIRST_SENTENCE_SQL = statement(
    r"""
    SELECT page_id, regexp_extract_all(piece, '(?s)\x27{3,5}.*?\x27{3,5}.*?\.')[1] AS first_sentence FROM pieces
    """,
    pieces=r"""
    SELECT page_id,
           regexp_extract(wikitext, '(?s)\x27{3,5}[^\n]*?\x27{3,5}.*') AS rest,
           regexp_replace(split_part(rest, chr(10), 1), '[<space>]+$', '') AS line,
           replace(regexp_extract(rest, '\n[^.]*[^\n]*'), chr(10), '') AS further,
           CASE WHEN contains(line, '.') THEN line ELSE line || further END AS piece
    FROM dump_pages
    """,
)

PAGE_INFOBOX_SQL = statement(
    "SELECT page_id, regexp_replace(box, '(?s)<.*?>.*?<.*?>', '', 'g') || ' }' AS infobox FROM raw_boxes",
    raw_boxes=r"""
    SELECT page_id,
           replace(replace(wikitext, chr(10), ''), '<br>', '') AS line,
           regexp_extract_all(line, '(?s)(\{\{Infobox.*?)\}\} *\x27{3}', 1)[1] AS box
    FROM dump_pages
    """,
)

INFOBOX_FIELDS_SQL = statement(
    """
    SELECT page_id, name,
           CASE WHEN name IN ('author', 'editor') THEN replace(replace(raw, '[[', ''), ']]', '') ELSE raw END AS value
    FROM looked_up WHERE raw IS NOT NULL
    """,
    boxes=PAGE_INFOBOX_SQL,
    named="""
    SELECT *, unnest(['author', 'authors', 'editor', 'editors', 'genre', 'release_date', 'published', 'pub_date',
                      'pages', 'birth_place']) AS name
    FROM boxes
    """,
    looked_up="SELECT *, regexp_extract_all(infobox, name || ' *=([^|}]*)', 1)[1] AS raw FROM named",
)

SENTENCE_GENRE_CHECK_SQL = statement(
    """
    SELECT page_id, genre_phrase,
           EXISTS (FROM genre_list WHERE contains(phrase, genre_phrase)) AS in_list,
           EXISTS (FROM genre_list WHERE phrase = genre_phrase) AS listed_exactly
    FROM claims WHERE claim <> ''
    """,
    sentences=PAGE_FIRST_SENTENCE_SQL,
    claims=r"""
    SELECT page_id,
           regexp_extract(first_sentence,
                          '(?s)\x27{3,5}.*?\x27{3,5}( \(.*\))? is a ((\[\[)?(.*? ){1,3}(\]\])?by)', 2) AS claim,
           lower(translate(claim[:-4], '[]', '')) AS genre_phrase
    FROM sentences
    """,
)

_CLASSIFIED_PAGES_SQL = statement(
    """
    SELECT page_id, title, wikitext, infobox, first_sentence,
           CASE WHEN contains(infobox, '{{Infobox book') THEN ['book', 'infobox']
                WHEN in_list THEN ['book', 'sentence']
                WHEN contains(infobox, '{{Infobox writer') THEN ['writer', 'infobox']
                WHEN regexp_matches(first_sentence, '(?s)(was|is) an? .* (writer|poet|novelist)')
                THEN ['writer', 'sentence']
                ELSE ['other', NULL] END AS verdict,
           verdict[1] AS kind, verdict[2] AS evidence
    FROM dump_pages JOIN boxes USING (page_id) JOIN sentences USING (page_id) LEFT JOIN checks USING (page_id)
    """,
    boxes=PAGE_INFOBOX_SQL,
    sentences=PAGE_FIRST_SENTENCE_SQL,
    checks=SENTENCE_GENRE_CHECK_SQL,
)

_PAGES_WITH_FIELDS_SQL = statement(
    "SELECT * FROM classified LEFT JOIN gathered USING (page_id)",
    classified=_CLASSIFIED_PAGES_SQL,
    fields=INFOBOX_FIELDS_SQL,
    gathered="SELECT page_id, map_from_entries(list((name, value))) AS box FROM fields GROUP BY page_id",
)

PAGE_CLASSIFY_SQL = statement(
    "SELECT page_id, kind, evidence FROM classified", classified=_CLASSIFIED_PAGES_SQL
)

BOOK_FIELDS_SQL = statement(
    r"""
    SELECT page_id, title,
           nullif(coalesce(box['author'], box['authors'], box['editor'], box['editors'],
                           regexp_extract(first_sentence, '(?s)by .*?\[\[(.*?)\]\]', 1)), '') AS author,
           translate(CASE WHEN box['genre'] = ''
                          THEN nullif(regexp_extract(first_sentence, '(?s)is a (?:\[\[)?(.*?)by', 1), '')
                          ELSE box['genre'] END, '()[]', '') AS genre,
           coalesce(regexp_extract_all(concat_ws(' ', box['release_date'], box['published'], box['pub_date']),
                                       '[0-9]{4}')[1],
                    box['pub_date'], regexp_extract_all(first_sentence, '[0-9]{4}')[1]) AS publ_year,
           box['pages'] AS num_pages
    FROM valued WHERE kind = 'book'
    """,
    valued=_PAGES_WITH_FIELDS_SQL,
)

WRITER_NATIONALITY_SQL = statement(
    """
    SELECT page_id, title AS name,
           replace(translate(string_split(place, ',')[-1], '[]#();.:"', ''), repeat(chr(39), 2), '') AS nationality
    FROM placed
    """,
    valued=_PAGES_WITH_FIELDS_SQL,
    placed="""
    SELECT *, CASE WHEN infobox IS NULL OR box['birth_place'] = ''
                   THEN regexp_extract_all(first_sentence, '(?:was|is) an? ([^ ]*) ', 1)[1]
                   ELSE box['birth_place'] END AS place
    FROM valued WHERE kind = 'writer'
    """,
)

BOOK_WORD_HISTOGRAM_SQL = statement(
    "SELECT page_id, word, count(*)::INT AS freq FROM words ANTI JOIN stop_words USING (word) GROUP BY ALL",
    classified=_CLASSIFIED_PAGES_SQL,
    cleaned=r"""
    SELECT page_id,
           regexp_extract(wikitext, '(?s)\x27{3,5}.*?\x27{3,5}(.*?)==', 1) AS abstract,
           regexp_replace(regexp_replace(abstract, '(?s)<.*?>.*?<.*?>', '', 'g'), '(?s)\{\{.*?\}\}', '', 'g') AS prose,
           replace(translate(prose, '|[]#,();.:"', ' '), repeat(chr(39), 2), '') AS bare
    FROM classified WHERE kind = 'book'
    """,
    words="SELECT page_id, unnest(regexp_extract_all(lower(bare), '[^<space>]+')) AS word FROM cleaned",
)

CLASSIFIER_CONFUSION_SQL = statement(
    """
    SELECT page_kind AS labelled, kind AS predicted, count(*) AS n_pages,
           count(*) / sum(count(*)) OVER (PARTITION BY page_kind) AS share_of_labelled,
           count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share_of_predicted
    FROM classified JOIN page_labels USING (page_id) WHERE page_kind IS NOT NULL GROUP BY page_kind, kind
    """,
    classified=_CLASSIFIED_PAGES_SQL,
)

PAGE_LEAD_SECTION_SQL = statement(
    r"""
    SELECT page_id,
           list_reduce([regexp_replace(section, '(?s)<.*?>', '', 'g'), '[cC]ite', 'flatlist', '[uU][rR][lL]',
                        'plainlist', 'ill', '[uU][sS][eE]', 'Italic', 'Unbulleted list', 'lang'],
                       lambda rest, name: regexp_replace(rest, '(?s)\{\{' || name || '.*?\}\}', '', 'g')) AS lead
    FROM sections
    """,
    sections=r"""
    SELECT page_id,
           replace(replace(wikitext, chr(10), ''), '<br>', '') AS line,
           nullif(CASE WHEN contains(line, '{{Infobox') THEN regexp_extract(line, '(?s)\{\{Infobox .*?={2,3}')
                       ELSE regexp_extract(line, '(?s)^.*?={2,3}') END, '') AS section
    FROM dump_pages
    """,
)

TEMPLATE_USAGE_SQL = statement(
    """
    SELECT name, count(*) AS n_uses, count(DISTINCT page_id) AS n_pages, count(*) FILTER (depth > 1) AS n_nested,
           count(*) FILTER (encloses) AS n_enclosing, max(depth)::INT AS max_depth,
           regexp_matches(
               name, '^([cC]ite|flatlist|[uU][rR][lL]|plainlist|ill|[uU][sS][eE]|Italic|Unbulleted list|lang)'
           ) AS listed
    FROM nested WHERE step = 1 GROUP BY name
    """,
    bracketed=r"""
    SELECT page_id, regexp_extract_all(regexp_replace(wikitext, '(?s)<!--.*?-->', '', 'g'), '\{\{[^|{}]*|\}\}') AS found
    FROM dump_pages
    """,
    brackets="SELECT page_id, unnest(found) AS bracket, generate_subscripts(found, 1) AS place FROM bracketed",
    levelled="""
    SELECT *, if(bracket = '}}', -1, 1) AS step,
           sum(step) OVER (PARTITION BY page_id ORDER BY place) - least(step, 0) AS level
    FROM brackets
    """,
    paired="""
    SELECT * FROM levelled
    WINDOW same_level AS (PARTITION BY page_id, level ORDER BY place)
    QUALIFY if(step = 1, lead(step) OVER same_level, lag(step) OVER same_level) = -step
    """,
    nested="""
    SELECT page_id, step, regexp_replace(bracket[3:], '^[<space>]+|[<space>]+$', '', 'g') AS name,
           sum(step) OVER in_page AS depth, lead(step) OVER in_page = 1 AS encloses
    FROM paired
    WINDOW in_page AS (PARTITION BY page_id ORDER BY place)
    """,
)
