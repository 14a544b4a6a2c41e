"""Quality rules that clean line by line before they judge a document.

Every line is checked for punctuation, navigation and boilerplate.  Runs of short
lines without punctuation are navigation too.  Lines that fail are removed, and a document that loses too much of its text is rejected.
A few counts over the whole text reject documents that are too short or repeat
themselves.  Everything is a SQL expression, so the rules run inside the scan
and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"          # white space between words
SYMBOLS = "#*$%&|<>"
ODD_MARKS = f"[{SYMBOLS}!?»•·]"    # what the punctuation and menu rules count

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50           # words inside three-word windows that recur
MAX_LINE_SYMBOLS = 0.2            # symbols per word of a line with more than one
MAX_LINE_MARKS = 0.3              # `!` and `?` per word of a line
MIN_MENU_ITEMS = 3                # separators that make a line a menu
MIN_MENU_LINES = 5                # bare lines in a row that make a menu
MAX_MENU_LINE = 120               # characters of such a line
MIN_TITLE_WORDS = 8               # capitalised words that make a bare line a menu
MIN_KEPT_SHARE = 0.5              # of a document's word characters

# Marks that belong to clean text: of lists, headings, quotes and prompts at the
# start of a line, and pairs around words in bold or italics.
FORMAT_MARKS = (r"^[\x20\t]*(?:#{1,6}|[*>$%])[\x20\t]+"
                r"|(?<![\p{L}\d*])(\*{1,2})(?=[^\s*])[^*]+(?<=\S)\1(?![\p{L}\d*])")
# Program code is full of symbols, but seldom has one three times in a row; such a
# line ends or computes like a statement.
CODE_LINE = (rf"^(?!.*([{SYMBOLS}])\1\1).*(?:"
             r"[{};][\x20\t\r]*$|\s(?:=|[-+=!<>]=|&&|\|\||[-=]>)\s|(?<!\S)#(?:include|define|!))")

# A bare line has no punctuation of sentences or code, and no mark or number of
# a list before it.  Verse and speech may lack punctuation too, but are full of little
# words.  Possessive repeats keep long menus off the stack.
LITTLE_WORDS = f"(?:[^\\n]{{0,{MAX_MENU_LINE}}}?" r"(?<!\S)\p{Ll}{1,3}(?!\S)){2}"
BARE_LINE = (rf"[\x20\t\r]*+(?![-*+#>•·–]|\d|{LITTLE_WORDS})"
             r"[^\n.,;:!?…\"”»。、，！？：；؟،।=(){}\[\]<>]" f"{{1,{MAX_MENU_LINE}}}+" r"(?:\n\s*+|\z)")
TITLE_LINE = (r"[\x20\t]*+(?:\p{Lu}\p{Ll}*+(?:[\x20\t\r]++|(?=\n|\z)))" f"{{{MIN_TITLE_WORDS},}}+"
              r"(?:\n|\z)")
MENU = f"(?m)^(?:(?:{BARE_LINE}){{{MIN_MENU_LINES},}}+|{TITLE_LINE})"

# Phrases of page furniture; a short line that holds one is not prose.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "all rights reserved", "back to top", "click here",
    "cookie notice", "cookie policy", "cookie preferences", "cookie settings", "enable javascript",
    "javascript is disabled", "javascript is not enabled", "javascript is required", "lorem ipsum",
    "privacy policy", "requires javascript", "terms of service", "terms of use", "use of cookies",
    "uses a cookie", "uses cookies", "we use cookies",
)
MAX_BOILERPLATE_WORDS = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and use it many times in `body`."""
    return F.transform(F.array(value), body)[0]


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def with_repeated_words(docs: DataFrame, words: str, result: str) -> DataFrame:
    """Add how many words lie in a three-word window that occurs twice or more.

    Windows are packed as 40 bits of their hash and 24 bits of their position
    and sorted as plain numbers, so equal windows become neighbours.  The few
    that look alike are then compared by their whole hash.
    """
    low = F.lit((1 << 24) - 1)
    size = F.greatest(F.size(words) - 2, F.lit(0))
    n_sorted = F.size("_sorted")

    def window_hash(i: Column, first: Column | None = None) -> Column:
        first = F.get("_hashes", i) if first is None else first
        return (first.bitwiseXOR(F.shiftleft(F.get("_hashes", i + 1), 1))
                .bitwiseXOR(F.shiftleft(F.get("_hashes", i + 2), 2)))

    def alike(i: Column) -> Column:
        both = F.get("_sorted", i).bitwiseXOR(F.get("_sorted", i + 1))
        return F.shiftrightunsigned(both, 24) == 0

    def recurring(found: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce((i > 0) & (F.get(found, i - 1)["h"] == x["h"]), F.lit(False)) \
                | F.coalesce(F.get(found, i + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(found, same), lambda x: x["i"]))

    def covered(positions: Column) -> Column:
        # A window adds the words that the one before it left uncovered.
        return F.aggregate(
            F.transform(positions, lambda x, j: F.when(j == 0, F.lit(3)).otherwise(
                F.least(F.lit(3), x - F.get(positions, j - 1)))),
            F.lit(0).cast("long"), lambda total, x: total + x)

    packed = F.transform(F.slice("_hashes", 1, size), lambda h, i: window_hash(i, h).bitwiseAND(
        F.bitwise_not(low.cast("long"))).bitwiseOR(i.bitwiseAND(low).cast("long")))
    pairs = F.when(n_sorted > 1, F.filter(
        F.sequence(F.lit(0), F.greatest(n_sorted - 2, F.lit(0))), alike))
    positions = F.transform(
        F.array_distinct(F.concat("_pairs", F.transform("_pairs", lambda i: i + 1))),
        lambda i: F.get("_sorted", i).bitwiseAND(low.cast("long")).cast("int"))
    # Texts of over 2^24 words don't fit the packing; all their windows are compared.
    everywhere = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)))
    found = F.transform(F.when(size > (1 << 24), everywhere).otherwise(positions),
                        lambda i: F.struct(window_hash(i).alias("h"), i.alias("i")))
    return (docs.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_sorted", F.sort_array(packed))
            .withColumn("_pairs", pairs)
            .withColumn(result, F.when(F.size("_pairs") > 0, let(
                F.sort_array(found), lambda x: let(recurring(x), covered)))
                .otherwise(F.lit(0).cast("long")))
            .drop("_hashes", "_sorted", "_pairs"))


def without_menus(text: Column) -> Column:
    """The text without menus that have an entry, or entries parted by spaces, in a line."""
    return F.when(text.rlike(MENU), F.regexp_replace(
        F.regexp_replace(text, MENU, ""), r"\n\z", "")).otherwise(text)


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose."""
    def odd_marks(words: Column) -> Column:
        symbols = count_matches(F.regexp_replace(line, FORMAT_MARKS, ""), f"[{SYMBOLS}]")
        marks = count_matches(line, "[!?]")
        menu = count_matches(line, r"\s[|»>•·]\s") >= MIN_MENU_ITEMS
        return (((symbols > 1) & (symbols > MAX_LINE_SYMBOLS * words) & ~line.rlike(CODE_LINE))
                | ((marks > MAX_LINE_MARKS * words) & (marks > 2)) | menu)

    n_words = count_matches(line, f"[^{SPACE}]+")
    return ~((line.rlike(ODD_MARKS) & let(n_words, odd_marks))
             | (holds_phrase(F.lower(line)) & (n_words <= MAX_BOILERPLATE_WORDS)))


def holds_phrase(lowered: Column) -> Column:
    return reduce(or_, [lowered.contains(phrase) for phrase in BOILERPLATE])


def judge_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the rule counts, `clean_text`, `base_failed` and `kept` to each row.

    A null or empty text has no words, fails and is not kept.  Repeated rows
    are judged alike.  Existing columns with the names added here are replaced.
    """
    judged = docs.select(F.struct("*").alias("_row"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    text, words = F.col("_text"), F.col("_words")
    lines, prose = F.split(text, "\n"), F.col("_prose")
    spoken = F.filter(lines, lambda x: x.rlike(f"[^{SPACE}]"))
    judged = judged.withColumn("_prose", without_menus(text)).withColumns({
        "_words": words_of(text),
        "n_symbols": count_matches(text, f"[{SYMBOLS}]").cast("long"),
        "n_dup_lines": let(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        # Most texts hold nothing that a line could fail for.
        "clean_text": F.when(prose.rlike(ODD_MARKS) | holds_phrase(F.lower(prose)), F.array_join(
            F.filter(F.split(prose, "\n"), line_passes), "\n")).otherwise(prose),
    })
    judged = with_repeated_words(judged, "_words", "n_repeat_words").withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
    })
    clean = F.col("clean_text")
    clean_chars = F.char_length(F.regexp_replace(clean, f"[{SPACE}]+", ""))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    enough = (clean == text) | (clean_chars >= MIN_KEPT_SHARE * F.col("word_chars"))
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text",
             "base_failed", "kept"]
    # A filter on a result must not be pushed down to where it would repeat all
    # the work above, so the rows leave through a generator.
    return judged.select(F.inline(F.array(F.struct(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c not in added], *added))))


def keep_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with the failed lines removed from their text
    and the columns of the input."""
    judged = judge_quality(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    return judged.where("kept").select(
        *[(F.col("clean_text") if c == text_col else F.col("row")[c]).alias(c)
          for c in docs.columns])
