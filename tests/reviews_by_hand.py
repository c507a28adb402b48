"""Plain Python reference implementations of the computations on the review tables."""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from termlens.profiles import DELIMITERS
from termlens.sources.tables import table_path
from tests.selection_by_hand import reference_select_terms


def given(value: str | None) -> bool:
    return bool(value and value.strip(" "))


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(timestamp.weekday())


def draw(review) -> float:
    return (
        int(hashlib.md5(f"42:{review.review_id}".encode()).hexdigest()[:8], 16) / 2**32
    )


def chi2(a: int, b: int, c: int, d: int) -> Fraction:
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    return Fraction((a + b + c + d) * (a * d - b * c) ** 2, marginal_product or 1)


def doc_freq(docs) -> Counter:
    return Counter(term for doc in docs for term in set(doc.tokens))


def build_contingency_tables(docs, label_field: str = "category") -> dict:
    """Return the 2x2 contingency table ``(a, b, c, d)`` for each label and each of its terms."""
    total_freq = doc_freq(docs)
    return {
        label: {
            term: (
                a,
                len(group) - a,
                total_freq[term] - a,
                len(docs) - len(group) - total_freq[term] + a,
            )
            for term, a in doc_freq(group).items()
        }
        for label, group in group_by(
            docs, lambda doc: getattr(doc, label_field)
        ).items()
    }


def best(tables: dict, positive_only: bool = False) -> list[tuple]:
    """Return the top 75 terms by chi-square with their contingency table, score and rank."""
    terms = [
        t for t, (a, b, c, d) in tables.items() if a * d > b * c or not positive_only
    ]
    terms.sort(key=lambda term: (-chi2(*tables[term]), term))
    return [
        (t, tables[t], float(chi2(*tables[t])), rank)
        for rank, t in enumerate(terms[:75], 1)
    ]


def ranking(
    docs, label_field: str = "category", positive_only: bool = False
) -> list[tuple]:
    tables = build_contingency_tables(docs, label_field)
    return [
        (label, *row) for label in tables for row in best(tables[label], positive_only)
    ]


def compute_unit_vector(doc, idf: dict[str, float]) -> dict[str, float]:
    tfidf = {
        term: n * idf[term]
        for term, n in sorted(Counter(doc.tokens).items())
        if term in idf
    }
    return {
        term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
    }


class ReferenceFeatureModel:
    """Labels, vocabulary and the 2,000 selected terms fitted on a corpus, each in index order."""

    def __init__(self, docs) -> None:
        self.sizes = Counter(doc.category for doc in docs)
        self.labels = sorted(self.sizes, key=lambda label: (-self.sizes[label], label))
        term_counts = Counter(term for doc in docs for term in doc.tokens)
        doc_counts = doc_freq(docs)
        terms = [
            term for term in term_counts if 2 <= doc_counts[term] <= 0.95 * len(docs)
        ]
        terms.sort(key=lambda term: (-term_counts[term], term))
        self.term_idx = {term: n for n, term in enumerate(terms)}
        self.idf = {
            term: math.log((len(docs) + 1) / (doc_counts[term] + 1)) for term in terms
        }
        counts = [
            (doc.category, Counter(t for t in doc.tokens if t in self.idf))
            for doc in docs
        ]
        self.feature_idx = {
            term: n for n, term in enumerate(reference_select_terms(counts, 2000))
        }
        self.selected_idf = {term: self.idf[term] for term in self.feature_idx}

    def vector_rows(self, doc) -> list[tuple]:
        label = doc.category
        label_idx = [*self.labels, label].index(label) if given(label) else None
        vector = compute_unit_vector(doc, self.selected_idf)
        entries = [
            (term, self.feature_idx[term], weight) for term, weight in vector.items()
        ]
        return [(label_idx, *entry) for entry in entries or [(None, None, None)]]


class ReferenceDataset:
    """The tables of a data directory loaded as lists of rows, plus derived reference results."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.stopwords = {
            row.line.strip().lower() for row in self.table("stopword_lines")
        } - {""}
        self.reviews = self.table("reviews")
        self.messages = [
            *{row.message_id: row for row in self.table("review_feed")}.values()
        ]
        predictions = {
            row.prediction_id: row for row in self.table("prediction_log")
        }.values()
        self.scorings = [
            row for row in predictions if given(row.label) and given(row.prediction)
        ]
        self.report_docs = self.for_report(self.reviews)
        self.learning_docs = [
            d for d in self.for_scoring(self.reviews) if given(d.category)
        ]
        self.model_idf = {row.term: row.idf for row in self.table("model_terms")}
        self.intercepts = {
            row.category: row.intercept for row in self.table("model_classes")
        }
        self.weights = {
            (r.category, r.term): r.weight for r in self.table("model_weights")
        }

    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(table_path(self.data_dir, name)).to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def for_report(self, rows) -> list[SimpleNamespace]:
        docs = []
        for row in (row for row in rows if row.category):
            parts = (
                part for part in (row.summary, row.review_text) if part and part.strip()
            )
            text = html.unescape(" ".join(parts)).lower()
            raw_tokens = re.findall(rf"[^\d{re.escape(DELIMITERS)}]+", text)
            tokens = [
                token
                for token in raw_tokens
                if len(token) > 1 and token not in self.stopwords
            ]
            docs.append(SimpleNamespace(**vars(row), pieces=raw_tokens, tokens=tokens))
        return docs

    def for_scoring(self, rows) -> list[SimpleNamespace]:
        docs = []
        for row in (
            row for row in rows if given(row.summary) or given(row.review_text)
        ):
            text = f"{row.summary or ''} {row.review_text or ''}".lower()
            raw_tokens = re.findall(f"[^{re.escape(DELIMITERS)}]+", text)
            candidates = (
                token for token in raw_tokens if len(token.encode("utf-16-le")) > 2
            )
            tokens = [token for token in candidates if token not in self.stopwords]
            docs.append(SimpleNamespace(**vars(row), tokens=tokens))
        return docs

    def exported(self, to_text: Callable = lambda value: None) -> list[SimpleNamespace]:
        """Parse the export lines that are JSON objects; ``to_text`` converts non-string values."""
        records = []
        for row in self.table("review_lines"):
            try:
                get_field = json.loads(row.line.strip()).get
            except (ValueError, AttributeError):
                continue
            values = map(get_field, ("category", "summary", "reviewText"))
            texts = (
                v if v is None or isinstance(v, str) else to_text(v) for v in values
            )
            fields = dict(zip(("category", "summary", "review_text"), texts))
            records.append(SimpleNamespace(**vars(row), **fields))
        return records

    @cached_property
    def fit(self) -> ReferenceFeatureModel:
        return ReferenceFeatureModel(self.learning_docs)

    @cached_property
    def top_terms(self) -> list[tuple]:
        return ranking(self.report_docs)

    def scored(self, rows) -> list[SimpleNamespace]:
        """Return the rows that have text, with the stored model's margins and predictions."""
        docs = self.for_scoring(rows)
        for doc in docs:
            doc.vector = compute_unit_vector(doc, self.model_idf)
            doc.margins = {
                label: intercept
                + sum(
                    self.weights.get((label, t), 0) * x for t, x in doc.vector.items()
                )
                for label, intercept in sorted(self.intercepts.items())
            }
            doc.prediction = max(doc.margins, key=doc.margins.get)
            doc.margin = doc.margins[doc.prediction]
        return docs
