"""Quality rules: a table of thresholds, compiled into one column of built-in Spark functions.

A text is measured once (words, characters, symbols, stop words, lines, repeated
passages) and every rule bounds one measure or the share of one in another. All of
it is a single expression over the text, so it runs in one projection beside the
scan: nothing is shuffled, exploded or handed to Python, whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to in is was for that it on with as by at from are this be have or had not but they which an a".split(),
    *"der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch es an werden aus er hat dass".split(),
    *"le la les de des et un une du en est que qui dans pour pas sur au avec ce il sont par plus".split(),
    *"el los las del y es una por con para su al lo como más pero sus se no".split(),
)


@dataclass(frozen=True)
class Rule:
    """``part`` must stay between ``low`` and ``high``, each times ``whole`` if one is named."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self, measures: Column) -> Column:
        part = measures[self.part]
        whole = measures[self.whole] if self.whole else F.lit(1)
        bounds = [part < whole * F.lit(self.low)] if self.low is not None else []
        bounds += [part > whole * F.lit(self.high)] if self.high is not None else []
        return F.greatest(*bounds) if len(bounds) > 1 else bounds[0]


LENGTH = Rule("few words", "n_words", low=50)
REPEATS = Rule("repeated passages", "n_repeat_words", "n_words", high=0.5)
RULES = (
    LENGTH,
    REPEATS,
    Rule("word length", "word_chars", "n_words", low=2, high=14),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.03),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


_PLACE_BITS = 24


def _repeat_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice in the text.

    A run is sorted as one long that holds 40 bits of its hash and its place, which
    brings equal runs together at n log n steps, even in a text that repeats one word
    throughout. Where neighbours share a hash but not their words, or places don't fit,
    the runs are sorted by the words themselves, so the count is always exact.
    """
    mask = F.lit((1 << _PLACE_BITS) - 1).cast("long")

    def run(at: Column) -> list[Column]:
        return [F.get(words, at + i) for i in range(3)]

    def code(x: Column) -> Column:
        return F.shiftright(x, _PLACE_BITS)

    def place(ordered: Column) -> Callable[[Column, Column], Column]:
        def of(x: Column, i: Column) -> Column:
            after, at = F.get(ordered, i + 1), x.bitwiseAND(mask).cast("int")
            other = F.struct(*run(at)) != F.struct(*run(after.bitwiseAND(mask).cast("int")))
            return (
                F.when(code(x) == code(after), F.when(other, F.lit(-1)).otherwise(at))
                .when(code(x) == code(F.get(ordered, i - 1)), at)
            )

        return of

    hashed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda _, i: F.shiftleft(F.xxhash64(*run(i)), _PLACE_BITS).bitwiseOR(i.cast("long")),
    )
    quick = _let(F.sort_array(hashed), lambda ordered: F.sort_array(F.array_compact(F.transform(ordered, place(ordered)))))
    fits = F.size(words) < (1 << _PLACE_BITS)
    return _let(
        F.when(fits, quick), lambda places: F.when(fits & (F.coalesce(F.get(places, F.lit(0)), F.lit(0)) >= 0), _covered(places))
        .otherwise(_covered(_exact_places(words)))
    )


def _exact_places(words: Column) -> Column:
    """Where runs of three words start that are found at least twice, by sorting the words themselves."""
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.struct(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")),
    )

    def repeated(ordered: Column) -> Column:
        def place(r: Column, i: Column) -> Column:
            return F.when((r.run == F.get(ordered, i + 1).run) | (r.run == F.get(ordered, i - 1).run), r["at"])

        return F.sort_array(F.array_compact(F.transform(ordered, place)))

    return _let(F.sort_array(runs), repeated)


def _covered(places: Column) -> Column:
    """Words under runs of three that start at the given places, in order."""
    return _let(
        places,
        lambda starts: F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def measures(text: Column | str) -> Column:
    """The counts that rules refer to, as a struct of longs; a null text counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def count(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.regexp_replace(text, _SPACE, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])

    def split(text: Column) -> Column:
        words = F.filter(F.split(text, _SPACE), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return _let(words, lambda w: _let(lines, lambda l: count(text, w, l)))

    return _let(text, split)


def judge(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """All measures of a text and ``broken``, the names of the rules it breaks, in the table's order.

    Null and empty texts have all counts zero and break the rule on length only.
    """

    def verdict(m: Column) -> Column:
        broken = F.array_compact(F.array(*[F.when(r.broken(m), F.lit(r.name)) for r in rules]))
        return F.struct(m.alias("measures"), broken.alias("broken"))

    return _let(measures(text), verdict)
