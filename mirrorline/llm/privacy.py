"""Information-theoretic sanitisation (Sánchez and Batet, "C-sanitized: a privacy model for document redaction").

Redacting an address is not enough if it can be inferred from context. A protected entity c has an
information content of IC(c) = -log p(c) bits, of which a term t discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)), where the probabilities are relative document frequencies. A term
that discloses at least IC(c) / alpha is replaced by its generalization if that is below the threshold,
and is redacted otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    inline,
    log2,
    struct,
    xxhash64,
)

from mirrorline.llm.arrays import offsets_to_parent_indices, pack_lists, value_counts
from mirrorline.llm.frames import (
    annotate,
    materialize_lookup,
    temp_column_name,
    checkpoint_to_parquet,
    to_valid_utf8,
)
from mirrorline.llm.identifiers import PREFILTER_PATTERN, Mention, find_identifiers
from mirrorline.llm.texts import TERM_CHARACTERS, as_objects, iter_chunks, split_terms

REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = regex.compile(f"[{TERM_CHARACTERS}]+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MENTIONS_SCHEMA = (
    "mentions array<struct<kind: string, start: int, end: int, entity: string>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def _iter_terms(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(term, start, end)`` in order, using the same lower-casing as the document frequency counts."""
    spans = [match.span() for match in _TERM_PATTERN.finditer(text)]
    lowercase_terms = as_objects(
        pc.utf8_lower(pa.array([text[start:end] for start, end in spans], pa.string()))
    )
    return ((term, *span) for term, span in zip(lowercase_terms, spans))


def _replace_spans(text: str, edits: list[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits. Overlapping edits are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class Sanitizer:
    """Redacts direct identifiers and the lower-case terms in ``names``, along with terms that disclose them.

    A higher ``alpha`` is stricter; at 1, only terms that never occur without the entity are sanitized.
    Every term that co-occurs with an entity is tested, so an entity found in a single text also causes
    that text's rare words to be sanitized: counts cannot distinguish a name from a word that is rare by
    chance. ``broader`` maps terms to their generalizations. Any other term is generalized to its first
    ``stem_length`` characters.
    """

    alpha: float = 1.25
    names: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3

    def sanitize(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``spans`` (``kind, start, end``, with code point offsets) and the ``sanitized`` text.

        Identifier spans come first, ordered by kind and start, followed by ``name`` and risky ``term`` spans.
        A term is replaced only in texts that mention an entity it discloses, so texts without mentions are
        returned unchanged and nulls stay null. Texts are scanned without truncation. Duplicate rows are
        preserved, and each counts towards the probabilities. Existing columns are kept unless they have
        the same name as an output column. Empty input produces empty output.
        """
        annotated = self._with_mentions(
            docs.select(
                struct("*").alias("row"), to_valid_utf8(text_column).alias("text")
            )
        )
        sensitive_docs = checkpoint_to_parquet(
            annotated.filter("size(mentions) > 0").withColumn(
                "text_key", xxhash64("text")
            )
        )
        risks = self._risks(
            docs.select(to_valid_utf8(text_column).alias("text")), sensitive_docs
        )[1]
        risky_terms_by_text = checkpoint_to_parquet(
            risks.groupBy("text_key").agg(collect_set("term").alias("risky"))
        )

        def redact(
            texts: pa.Array, mentions: pa.Array, risky_terms: pa.Array
        ) -> pa.Array:
            results = map(
                self._rewrite,
                as_objects(texts),
                mentions.to_pylist(),
                risky_terms.to_pylist(),
            )
            return pa.array(
                list(results),
                pa.struct({"spans": pa.list_(_SPAN_TYPE), "sanitized": pa.string()}),
            )

        # Mark the UDF as nondeterministic so the optimizer does not evaluate it once per struct field.
        redact_udf = arrow_udf(
            redact, f"spans {_SPANS_SCHEMA}, sanitized string"
        ).asNondeterministic()
        result_column = temp_column_name()
        original_text = col("row")[text_column].alias("sanitized")
        redacted = sensitive_docs.join(risky_terms_by_text, "text_key", "left")
        redacted = redacted.withColumn(
            result_column, redact_udf("text", "mentions", "risky")
        )
        unchanged = annotated.filter("size(mentions) = 0")
        unchanged = unchanged.withColumn(
            result_column,
            struct(array().cast(_SPANS_SCHEMA).alias("spans"), original_text),
        )
        combined = redacted.select("row.*", result_column).union(
            unchanged.select("row.*", result_column)
        )
        return combined.withColumns(
            {name: col(result_column)[name] for name in ("spans", "sanitized")}
        ).drop(result_column)

    def disclosures(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return ``entity, term, disclosed_bits, entity_bits`` for every term that :meth:`sanitize` flags as risky."""
        texts = docs.select(to_valid_utf8(text_column).alias("text"))
        sensitive_docs = (
            self._with_mentions(texts)
            .filter("size(mentions) > 0")
            .withColumn("text_key", xxhash64("text"))
        )
        return self._risks(texts, checkpoint_to_parquet(sensitive_docs))[0]

    def _with_mentions(self, texts: DataFrame) -> DataFrame:
        def find_mentions(chunk: pa.Array) -> list[list]:
            mentions = [[] for _ in range(len(chunk))]
            for row in pc.indices_nonzero(
                pc.match_substring_regex(chunk, PREFILTER_PATTERN)
            ).to_pylist():
                mentions[row] = find_identifiers(chunk[row].as_py())
            if self.names:
                terms = split_terms(chunk)
                is_name = np.array(
                    [term in self.names for term in as_objects(terms.vocabulary)], bool
                )
                for row in set(
                    offsets_to_parent_indices(terms.offsets)[
                        is_name[terms.codes]
                    ].tolist()
                ):
                    term_spans = _iter_terms(chunk[row].as_py())
                    mentions[row] += [
                        Mention("name", *span, term)
                        for term, *span in term_spans
                        if term in self.names
                    ]
            return [mentions]

        return annotate(texts, "text", lambda: find_mentions, _MENTIONS_SCHEMA)

    def _generalized(self, terms: pa.Array) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, self.stem_length), "*", ""
        )
        lookup_indices = pc.index_in(terms, pa.array(self.broader.keys(), pa.string()))
        return pc.coalesce(
            pa.array(self.broader.values(), pa.string()).take(lookup_indices), stems
        )

    def _concepts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return a vocabulary and the distinct ``(row index, code)`` pairs for all terms and their generalizations."""
        terms = split_terms(texts)
        encoded = pa.concat_arrays(
            [terms.vocabulary, self._generalized(terms.vocabulary)]
        ).dictionary_encode()
        rows, codes, _ = terms.counts()
        packed_pairs, _ = value_counts(
            rows << 32 | encoded.indices.to_numpy().reshape(2, -1)[:, codes]
        )
        return encoded.dictionary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def _document_counts(self, texts: DataFrame) -> DataFrame:
        """Return partial ``term, n`` counts that sum to each term's document frequency."""

        def count_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                concepts = (
                    self._concepts(batch["text"][chunk])
                    for chunk in iter_chunks(batch["text"])
                )
                partial_counts = [
                    pa.table({"term": terms, "n": np.bincount(codes)})
                    for terms, _, codes in concepts
                ]
                totals = (
                    pa.concat_tables(partial_counts)
                    .group_by("term", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                yield from totals.rename_columns({"n_sum": "n"}).select(
                    ["term", "n"]
                ).to_batches()

        return texts.mapInArrow(count_documents, "term string, n long")

    def _terms_of(self, texts: DataFrame) -> DataFrame:
        def extract_terms(chunk: pa.Array) -> list[pa.Array]:
            vocabulary, rows, codes = self._concepts(chunk)
            return [
                pack_lists(
                    vocabulary.take(codes),
                    np.searchsorted(rows, np.arange(len(chunk) + 1)),
                )
            ]

        return annotate(
            texts, "text", lambda: extract_terms, "terms array<string>"
        ).drop("text")

    def _risks(
        self, texts: DataFrame, sensitive_docs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the disclosures, and the ``text_key, term`` pairs where a risky term co-occurs with its entity."""
        mentions = sensitive_docs.select(
            "text_key", explode(array_distinct("mentions.entity")).alias("entity")
        )
        mentions = checkpoint_to_parquet(
            mentions.groupBy("text_key", "entity").agg(count("*").alias("copies"))
        )
        # Entities that occur in exactly the same texts (e.g. a long address list) form one cohort and are counted once.
        entities = mentions.groupBy("entity").agg(
            F.sum("copies").alias("n_entity"), bit_xor("text_key").alias("cohort")
        )
        entities = checkpoint_to_parquet(entities)
        cohorts = mentions.join(entities, "entity").groupBy("text_key", "copies")
        cohorts = checkpoint_to_parquet(
            cohorts.agg(collect_set(struct("cohort", "n_entity")).alias("cohorts"))
        )
        contexts = (
            sensitive_docs.select("text_key", "text")
            .dropDuplicates(["text_key"])
            .join(cohorts, "text_key")
        )
        cooccurrences = checkpoint_to_parquet(self._terms_of(contexts)).select(
            "text_key", "copies", "terms", inline("cohorts")
        )
        cooccurrences = cooccurrences.withColumn("term", explode("terms")).drop("terms")

        joint_counts = checkpoint_to_parquet(
            cooccurrences.groupBy("cohort", "n_entity", "term").agg(
                F.sum("copies").alias("n_both")
            )
        )
        candidate_keys = materialize_lookup(
            joint_counts.select(xxhash64("term").alias("term_key")).distinct()
        )
        doc_frequencies = self._document_counts(texts).join(
            candidate_keys, xxhash64("term") == col("term_key"), "left_semi"
        )
        doc_frequencies = checkpoint_to_parquet(
            doc_frequencies.groupBy("term").agg(F.sum("n").alias("n_term"))
        )

        entity_bits = log2(texts.count() / col("n_entity"))
        disclosed_bits = entity_bits + log2(col("n_both") / col("n_term"))
        is_risky = (disclosed_bits > 0) & (disclosed_bits >= entity_bits / self.alpha)
        metric_columns = disclosed_bits.alias("disclosed_bits"), entity_bits.alias(
            "entity_bits"
        )
        risky_terms = checkpoint_to_parquet(
            joint_counts.join(doc_frequencies, "term")
            .filter(is_risky)
            .select("cohort", "term", *metric_columns)
        )
        disclosures = (
            entities.select("cohort", "entity")
            .join(risky_terms, "cohort")
            .drop("cohort")
        )
        return disclosures, cooccurrences.join(risky_terms, ["cohort", "term"]).select(
            "text_key", "term"
        )

    def _rewrite(
        self, text: str, mentions: list[dict], risky_terms: list[str] | None
    ) -> tuple[list[tuple], str]:
        spans = [
            (mention["kind"], mention["start"], mention["end"]) for mention in mentions
        ]
        edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        if risky_terms:
            generalizations = dict(
                zip(risky_terms, as_objects(self._generalized(pa.array(risky_terms))))
            )
            is_redacted = np.zeros(len(text), bool)
            for _, start, end in spans:
                is_redacted[start:end] = True
            for term, start, end in _iter_terms(text):
                if term in generalizations and not is_redacted[start:end].all():
                    is_still_risky = (
                        generalizations[term] in generalizations
                        or generalizations[term] == f"{term}*"
                    )
                    spans.append(("term", start, end))
                    edits.append(
                        (
                            start,
                            end,
                            (
                                REDACTION_PLACEHOLDER
                                if is_still_risky
                                else generalizations[term]
                            ),
                        )
                    )
        return spans, _replace_spans(text, edits)
