"""Document fingerprints from closed syncmers of words, in built-in expressions only.

A run of ``WINDOW`` units is an anchor when the smallest unit hash in it is
its first or last one.  Whether a run is chosen depends on the run alone, so
a passage keeps its anchors wherever it stands, and an edit moves only the
anchors that it touches.  Any ``2 * WINDOW`` units in a row hold at least one.

Units are words.  Where words are not set apart by spaces, and in words of more
than ``LONGEST_WORD`` characters, every four characters in a row are a unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
LONGEST_WORD = 24
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
#: Group 1 is the unit that begins at a place; a word is then passed over whole, other text by one character.
UNIT = rf"(?=((?<!\S)[^\s{_UNSPACED}]{{1,{LONGEST_WORD}}}+(?!\S)|\S{{1,4}}))(?:\1(?!\S)|\S)"


def anchors(text: Column, window: int = WINDOW) -> Column:
    """The 32-bit hashes of the anchors of ``text``, in text order.

    A text too short to have any gets the hashes of its units instead.
    Null counts as empty; all texts without words have the same anchor.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(1))
    hashes = F.transform(units, lambda unit: F.xxhash64(unit))

    def chosen(h: Column) -> Column:
        run = lambda i: [F.get(h, i + k) for k in range(window)]
        closed = lambda i: F.least(run(i)[0], run(i)[-1]) <= F.least(*run(i))
        starts = F.when(F.size(h) >= window, F.sequence(F.lit(0), F.size(h) - window)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(F.filter(starts, closed), lambda i: F.hash(*run(i)))

    # One-element arrays bind a value to a name, so that it is computed once.
    def filled(h: Column) -> Column:
        single = F.when(F.size(h) > 0, F.transform(h, lambda unit: F.hash(unit))).otherwise(F.array(F.hash(h)))
        return F.get(F.transform(F.array(chosen(h)), lambda a: F.when(F.size(a) > 0, a).otherwise(single)), 0)

    return F.get(F.transform(F.array(hashes), filled), 0)


def fingerprint(anchor_list: Column) -> Column:
    """The anchors as text, in text order."""
    return F.array_join(anchor_list.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors as a share of all anchors of two documents, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
