"""Extract book and writer attributes from the infobox, falling back to the first sentence."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from litdex.functions.infobox import LookupOptions
from litdex.functions.markup import to_plain_text, strip_punctuation
from litdex.functions.text import (
    skip_to_first_match,
    delete_characters,
    delete_each,
    empty_to_null,
    first_match,
    first_year,
)

# Matches GENRE in "'''Name''' (parenthetical) is a GENRE by". The genre ends at the first "by" after
# three or more words, falling back to a "by" after two words or one only if there is no such match.
_GENRE_PATTERN = r"((?:(?:[^ ]*+ ){2}.*? |(?:[^ ]*+ ){1,2})(?:\]\])?)by"
_THROUGH_LAST_BY_PATTERN = r"(?s)\A.* (?:\]\])?by"

# The parenthetical is matched greedily, so if the first one fails to match, no later one is tried.
_SUBJECT_PATTERN = r"\A'{3,5}(?:(?>.*?'{3,5}(?= is a | \())(?: \(.*\))?|.*?'{3,5})"
_WRITER_SENTENCE_PATTERN = (
    "(?s)" + skip_to_first_match("(?:was|is) an? ") + ".* (?:writer|poet|novelist)"
)


def sentence_genre(sentence: Column) -> Column:
    """Return the lower-cased GENRE from a sentence of the form "X is a GENRE by ...", otherwise null."""
    phrase = first_match(
        regexp_extract(sentence, _THROUGH_LAST_BY_PATTERN, 0),
        f"{_SUBJECT_PATTERN} is a {_GENRE_PATTERN}",
        1,
    )
    return lower(regexp_replace(phrase, r"[\[\]]| \z", ""))


def describes_writer(sentence: Column) -> Column:
    """Return whether the sentence describes its subject as a writer, poet or novelist."""
    return sentence.rlike(_WRITER_SENTENCE_PATTERN)


def extract_country(birth_place: Column) -> Column:
    """Return the part after the last comma of "town, district, country"."""
    return substring_index(birth_place, ",", -1)


def document_name(title: Column) -> Column:
    """Return the document file name for a page title."""
    return concat(delete_each(title, "/"), lit(".txt"))


@dataclass(frozen=True)
class ExtractionRules:
    """Rules for classifying pages and extracting their attributes.

    By default, genre and birth place fall back to the sentence only if the infobox value is empty;
    ``fallback_on_missing`` extends this to missing and blank values. By default, a partial match with
    a listed genre classifies a sentence as describing a book; ``exact_genres`` requires a full match.
    """

    lookup: LookupOptions = LookupOptions()
    fallback_on_missing: bool = False
    exact_genres: bool = False

    def author(self, infobox: Column, sentence: Column) -> Column:
        """Return the author or editor, falling back to the first link after "by" in the sentence."""
        linked_author = first_match(
            sentence, skip_to_first_match("by ") + r"(?>.*?\[\[)(.*?)\]\]", 1
        )
        if self.lookup.link_aware:
            linked_author = to_plain_text(
                concat(lit("[["), linked_author, lit("]]")), by_target=True
            )
        return empty_to_null(coalesce(self.lookup.author(infobox), linked_author))

    def genre(self, infobox: Column, sentence: Column) -> Column:
        """Return the genre without brackets."""
        infobox_value = self.lookup.value(infobox, "genre")
        text = to_plain_text(sentence) if self.lookup.link_aware else sentence
        sentence_value = first_match(
            text, skip_to_first_match("is a ") + r"(?:\[\[)?(.*?)by", 1
        )
        genre = when(
            self._needs_sentence(infobox_value), empty_to_null(sentence_value)
        ).otherwise(infobox_value)
        return delete_characters(genre, "()[]")

    def year(self, infobox: Column, sentence: Column) -> Column:
        """Return the year of publication."""
        return coalesce(self.lookup.year(infobox), first_year(sentence))

    def nationality(self, infobox: Column, sentence: Column) -> Column:
        """Return the country of birth, falling back to the word after "is a" or "was a" in the sentence."""
        infobox_value = self.lookup.value(infobox, "birth_place")
        sentence_value = first_match(sentence, "(?:was|is) an? ([^ ]*+) ", 1)
        place = when(
            infobox.isNull() | self._needs_sentence(infobox_value), sentence_value
        ).otherwise(infobox_value)
        return strip_punctuation(extract_country(place))

    def _needs_sentence(self, infobox_value: Column) -> Column:
        if self.fallback_on_missing:
            return coalesce(trim(infobox_value), lit("")) == ""
        return infobox_value == ""


DEFAULT_RULES = ExtractionRules()
STRICT_RULES = ExtractionRules(
    LookupOptions(anchored=True, link_aware=True),
    fallback_on_missing=True,
    exact_genres=True,
)
