"""Character classes and column expressions for cleaning post text.

Java regular expressions run inside the JVM, so each cleaning step is one
built-in expression and the whole chain fuses into one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A web link: lower-case http:// or https:// and the longest run of letters, digits
# and the characters _ : # @ % / ; $ ( ) ~ ? + , - . < = \ &
LINK = r"https?://[\p{L}\p{N}_:#@%/;$()~?+,\-.<=\\&]*"

# ASCII punctuation except @, each replaced by a space.
PUNCTUATION_EXCEPT_AT = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~"

# Whitespace: Unicode separators, tab to carriage return, U+001C to U+001F, U+0085.
WHITESPACE = r"[\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+"

# Characters deleted from every token.
TOKEN_DELETIONS = "@“”¡"


def strip_links(text: Column) -> Column:
    """Replace every link, whole, by ', '."""
    return F.regexp_replace(text, LINK, ", ")


def words(text: Column) -> Column:
    """Whitespace-separated words, empty strings dropped."""
    return F.array_remove(F.split(text, WHITESPACE), "")


# A word that starts with @: not preceded by a non-space character.
_SPACE_CLASS = WHITESPACE[:-1]
_AT_WORD = r"(?<!" + _SPACE_CLASS.replace("[", "[^", 1) + r")@" + _SPACE_CLASS.replace("[", "[^", 1) + "*"


def strip_entities(text: Column) -> Column:
    """Punctuation (except @) to spaces, @-words dropped, words joined by one space."""
    spaced = F.translate(text, PUNCTUATION_EXCEPT_AT, " " * len(PUNCTUATION_EXCEPT_AT))
    return F.array_join(words(F.regexp_replace(spaced, _AT_WORD, "")), " ")


def tokens(text: Column) -> Column:
    """Lower-case tokens with @, curly double quotes and inverted exclamation deleted.

    Lower-casing and deleting those characters never creates or removes
    whitespace, so both are applied to the whole text before splitting; a
    token left empty by the deletions is dropped like any empty word.
    """
    return words(F.translate(F.lower(text), TOKEN_DELETIONS, ""))
