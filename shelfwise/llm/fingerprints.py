"""Document fingerprints by order minwise hashing.

A text is a row of tokens: words, or single characters in scripts without
spaces.  Long words, such as encoded data, are cut after certain characters, so
that an insertion changes only the tokens near it.  Sequences of three tokens are numbered by occurrence and hashed; the hashes fall into bins, and
each bin selects its two smallest.  The selected pair is hashed in the order
in which it stands in the text, so moving passages around changes the
fingerprint as well as exchanging them: the share of equal bins follows the
edit distance, not only the common words.

Everything is built-in Spark expressions over one row at a time; long texts
cost no more per character than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER = r"[!-\u0DFF]"  # signs of scripts with spaces; those above, such as Thai and Chinese, stand alone
# In order: a short word, a sign that stands alone, a part of a long word up to a cut, what has no cut, white space.
TOKEN = rf"{LETTER}{{1,12}}+(?!{LETTER})\s*|[^\s!-\u0DFF]\s*|{LETTER}{{2,30}}?[ae05AEаеАЕαε]\s*|{LETTER}{{1,12}}\s*|\s+"
BIN_BITS = 6  # 64 bins
PLACE_BITS = 24  # hashes keep the 40 bits above a token's place


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in column ``name``, an array of one BIGINT per filled bin.

    Null texts count as empty; an empty text has an empty fingerprint.
    """
    column = lambda step: f"_{name}_{step}"
    high = lambda x: F.shiftright(x, PLACE_BITS)
    placed = lambda x, place: F.shiftleft(high(x), PLACE_BITS) + place
    place_of = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    bin_of = lambda x: F.shiftright(x, 64 - BIN_BITS)
    at = F.get
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    tokens, sequences = F.col(column("tokens")), F.col(column("sequences"))
    starts, numbered, chosen = F.col(column("starts")), F.col(column("numbered")), F.col(column("chosen"))
    first = lambda i: (i == 0) | (high(at(sequences, i)) != high(at(sequences, i - 1)))
    # A run of equal sequences numbers its members from 0.
    occurrences = F.flatten(F.transform(starts, lambda s, i: upto(F.coalesce(at(starts, i + 1), F.size(sequences)) - s)))
    same_bin = lambda x, i: F.coalesce(bin_of(at(chosen, i)) == bin_of(x), F.lit(False))
    steps = {
        "tokens": F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"({TOKEN})"), F.lit(1)),
        "sequences": F.sort_array(F.transform(
            upto(F.when(F.size(tokens) > 0, F.greatest(F.size(tokens) - 2, F.lit(1))).otherwise(F.lit(0))),
            lambda i: placed(F.xxhash64(at(tokens, i), at(tokens, i + 1), at(tokens, i + 2)), i))),
        "starts": F.filter(upto(F.size(sequences)), first),
        "numbered": F.sort_array(F.zip_with(sequences, occurrences, lambda x, n: placed(F.xxhash64(high(x), n), place_of(x)))),
        # Sorted by hash, a bin's members are neighbours: those without two of them before are selected.
        "chosen": F.filter(numbered, lambda x, i: (i < 2) | (bin_of(at(numbered, i - 2)) != bin_of(x))),
        name: F.filter(F.transform(chosen, lambda x, i: F.when(
            (i > 0) & same_bin(x, i - 1), F.lit(None).cast("bigint")).when(
            ~same_bin(x, i + 1), F.xxhash64(bin_of(x), high(x))).when(
            place_of(x) < place_of(at(chosen, i + 1)), F.xxhash64(bin_of(x), high(x), high(at(chosen, i + 1)))).otherwise(
            F.xxhash64(bin_of(x), high(at(chosen, i + 1)), high(x)))), lambda x: x.isNotNull()),
    }
    result = docs
    for step, expression in steps.items():
        result = result.withColumn(step if step == name else column(step), expression)
    return result.drop(*[column(step) for step in steps if step != name])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins of two fingerprints, 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as one string."""
    return F.array_join(F.transform(fingerprint, F.hex), "")
