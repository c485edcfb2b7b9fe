"""Quality rules as a short-circuit cascade.

Every rule is timed and counted on a sample. The cascade then tries the rule with the most
rejections per second first and stops at the first rule that rejects a text, so most bad
texts never reach the costly rules. The order changes the time only: a text is rejected if
any rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


class Text:
    """A text with the measures that rules use, each computed when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines with a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text has at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        times = Counter(windows)
        if len(times) == len(windows):
            return 0
        covered, upto = 0, 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                covered += at + 3 - max(at, upto)
                upto = at + 3
        return covered

    @cached_property
    def letter_share(self) -> float:
        """Letters (any byte outside ASCII counts as one) among the bytes of words."""
        total = sum(map(len, self.words))
        return len(self.text.encode().translate(None, _NOT_LETTERS)) / total if total else 0.0

    @cached_property
    def capital_share(self) -> float:
        """Capitals A-Z among letters."""
        letters = self.text.encode().translate(None, _NOT_LETTERS)
        return 1 - len(letters.translate(None, _CAPITALS)) / len(letters) if letters else 0.0


Rule = Callable[[Text], bool]

#: Each rule says whether it rejects a text.
RULES: dict[str, Rule] = {
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated_lines": lambda t: 10 * t.n_dup_lines > 4 * len(t.lines),
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 12 * t.n_words,
    "few_letters": lambda t: t.letter_share < 0.5,
    "capitals": lambda t: t.capital_share > 0.5,
    "repeated_phrases": lambda t: 2 * t.n_repeat_words > t.n_words,
}


def rule_order(docs: DataFrame, rules: dict[str, Rule] = RULES, sample: int = 2000) -> list[str]:
    """Names of ``rules`` by rejections per second, highest first, as seen on about ``sample`` rows."""

    def time_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected[name] += bool(rule(Text(text or "")))
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": list(spent), "seconds": [spent[n] for n in spent], "rejected": [float(rejected[n]) for n in spent]},
            pa.schema([("rule", pa.string()), ("seconds", pa.float64()), ("rejected", pa.float64())]),
        )

    rows = docs.count()
    seen = docs.select("text").sample(min(1.0, sample / max(rows, 1)), seed=1).mapInArrow(time_rules, "rule string, seconds double, rejected double")
    rates = {r["rule"]: r["rate"] for r in seen.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()}
    return sorted(rules, key=lambda name: -rates.get(name, 0.0))


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES, measures: tuple[str, ...] = (), sample: int = 2000) -> DataFrame:
    """Run the cascade over every whole text of ``docs`` (doc_id, text).

    Returns doc_id, the whole-number ``measures`` of ``Text`` asked for, and rejected_by:
    the rule that stopped the text, null for a good one. Which of several failing rules is
    named depends on their order. A null text counts as empty. Each row gets a row.
    """
    order = [(name, rules[name]) for name in rule_order(docs, rules, sample)]
    fields = [("doc_id", pa.int64()), *((m, pa.int64()) for m in measures), ("rejected_by", pa.string())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = Text(text.as_py() or "")
                out.append((doc_id, *(getattr(text, m) for m in measures), next((name for name, rule in order if rule(text)), None)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*out), fields)], [n for n, _ in fields])

    schema = ", ".join(["doc_id long", *(f"{m} long" for m in measures), "rejected_by string"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
