"""Detect and redact personally identifiable information (PII).

Regexes with validation detect fixed-format PII. A semi-Markov CRF adds entities that depend on word
shape and context: names, street addresses, local phone numbers, birth dates, identity numbers and
secrets. Both run as part of the document scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from gridclim.llm.pii_examples import LabelledSentence, generate_training_sentences
from gridclim.llm.pii_features import Tokens
from gridclim.llm.pii_patterns import Span, pattern_spans
from gridclim.llm.semi_crf import OUTSIDE_LABEL, Segments, SemiCrf
from gridclim.llm.tasks import PortableBroadcast, map_text
from gridclim.llm.words import to_utf8_bytes

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PiiModel:
    """A CRF and its entity type names (``kinds``). Model size scales with the training set."""

    crf: SemiCrf
    kinds: list[str]

    @classmethod
    def for_corpus(cls, documents: DataFrame, n_sentences: int = 5000) -> PiiModel:
        """Train on synthetic entities injected into a bounded corpus sample; needs no labels."""
        return cls.train(generate_training_sentences(documents, n_sentences))

    @classmethod
    def train(cls, sentences: list[LabelledSentence]) -> PiiModel:
        """Train on annotated sentences. Spans excluded by ``Tokens.candidates`` are ignored."""
        kinds = sorted({span.kind for sentence in sentences for span in sentence.spans})
        if not kinds:
            raise ValueError("the sentences have no spans to learn from")
        tokens = Tokens.of([sentence.text.encode() for sentence in sentences])
        label_by_span = {
            (
                offset + len(text[:start].encode()),
                offset + len(text[:end].encode()),
            ): kinds.index(kind)
            for offset, (text, spans) in zip(tokens.text_bounds.tolist(), sentences)
            for kind, start, end in spans
        }
        candidates = tokens.candidates(taken=[])
        starts = tokens.starts[candidates.first]
        ends = tokens.ends[candidates.end - 1]
        labels = [
            label_by_span.get(span, OUTSIDE_LABEL)
            for span in zip(starts.tolist(), ends.tolist())
        ]
        sentence_ids = np.searchsorted(tokens.text_bounds, starts, "right") - 1
        token_offsets = np.searchsorted(tokens.starts, tokens.text_bounds)[sentence_ids]
        segments = Segments(
            candidates.first - token_offsets,
            candidates.end - token_offsets,
            candidates.features,
        )
        return cls(
            SemiCrf.fit(segments, sentence_ids, np.array(labels, int), len(kinds)),
            kinds,
        )

    def spans(self, text: Column | str = "text") -> Column:
        """Return all PII spans (``kind``, ``start``, ``end``) in code points, end-exclusive.

        Regex spans precede CRF spans, and each group is sorted by kind, then start. CRF spans never
        overlap each other or a regex span. Null or empty text has no spans. The result is a column
        expression usable on any DataFrame, and duplicate rows get identical spans.
        """
        return self._derive(text, _to_code_point_spans, _SPANS_TYPE)

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Null text becomes empty.

        Overlapping spans are merged and take the kind of the first.
        """
        return self._derive(text, _redact_spans, pa.string())

    def byte_spans(self, texts: list[bytes]) -> list[list[Span]]:
        """Detect the same spans as ``spans`` for in-memory texts, using byte offsets."""
        spans = list(map(pattern_spans, texts))
        tokens = Tokens.of(texts)
        offsets = tokens.text_bounds.tolist()
        candidates = tokens.candidates(
            [
                (offset + start, offset + end)
                for offset, text_spans in zip(offsets, spans)
                for _, start, end in text_spans
            ]
        )
        for segment, kind in sorted(
            self.crf.decode(candidates), key=lambda entity: entity[1]
        ):
            start, end = (
                tokens.starts[candidates.first[segment]],
                tokens.ends[candidates.end[segment] - 1],
            )
            text_id = tokens.text_bounds.searchsorted(start, "right") - 1
            spans[text_id].append(
                Span(self.kinds[kind], start - offsets[text_id], end - offsets[text_id])
            )
        return spans

    def _derive(
        self, text: Column | str, render: Callable, return_type: pa.DataType
    ) -> Column:
        broadcast_model = PortableBroadcast(self)

        def process_batch(texts: pa.Array) -> pa.Array:
            utf8_texts = to_utf8_bytes(texts)
            return pa.array(
                map(render, utf8_texts, broadcast_model.value.byte_spans(utf8_texts)),
                return_type,
            )

        return map_text(
            text, process_batch, from_arrow_type(return_type).simpleString()
        )


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[Span]:
    byte_to_char, prev_offset = {0: 0}, 0
    for offset in sorted({offset for span in spans for offset in span[1:]}):
        byte_to_char[offset] = byte_to_char[prev_offset] + len(
            text[prev_offset:offset].decode()
        )
        prev_offset = offset
    return [
        Span(kind, byte_to_char[start], byte_to_char[end]) for kind, start, end in spans
    ]


def _redact_spans(text: bytes, spans: list[Span]) -> bytes:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]".encode()]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])
