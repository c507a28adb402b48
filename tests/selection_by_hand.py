"""Reference chi-square feature selection using full contingency tables and exact fractions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction


def reference_select_terms(docs: Sequence[tuple[str, Counter]], k: int) -> list[str]:
    """Return the top ``k`` terms of ``(label, term counts)`` documents, in vocabulary order."""
    class_sizes = Counter(label for label, _ in docs)
    totals = Counter()
    levels = defaultdict(lambda: defaultdict(Counter))
    for label, counts in docs:
        totals.update(counts)
        for term, tf in counts.items():
            levels[term][tf][label] += 1
    vocabulary = sorted(totals, key=lambda term: (-totals[term], term))
    quantized_p_values = {
        term: round(_p_value([*levels[term].values()], class_sizes) * 2**53)
        for term in vocabulary
    }
    selected = set(sorted(vocabulary, key=quantized_p_values.get)[:k])
    return [term for term in vocabulary if term in selected]


def pearson_statistic(levels: list[Counter]) -> float:
    """Compute Pearson's chi-square from the per-label document counts of each feature level."""
    class_sizes = sum(levels, Counter())
    statistic = Fraction(0)
    for level in levels:
        for label, size in class_sizes.items():
            expected = Fraction(level.total() * size, class_sizes.total())
            statistic += (level[label] - expected) ** 2 / expected
    return float(statistic)


def _p_value(levels: list[Counter], class_sizes: Counter) -> float:
    without_term = class_sizes - sum(levels, Counter())
    if not without_term:
        return 1.0
    dof = len(levels) * (len(class_sizes) - 1)
    z = pearson_statistic([*levels, without_term]) / 2
    if z == 0:
        return 1.0
    powers = (dof / 2 - n for n in range(1, dof // 2 + 1))
    series = sum(
        math.exp(power * math.log(z) - z - math.lgamma(power + 1)) for power in powers
    )
    return series + dof % 2 * math.erfc(math.sqrt(z))
