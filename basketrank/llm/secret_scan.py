"""Incremental secret scanning backed by a ledger of content-addressed blobs.

Every version of every document is keyed by the SHA-256 of its text. The ledger records which rule
versions have been run on a blob and their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, and the findings are joined back to every row with that content.

The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrank.llm.arrays import split_batches
from basketrank.llm.documents import (
    DOC_ID,
    N_CHARS,
    ROW,
    TEXT,
    row_struct,
    text_or_empty,
)
from basketrank.plans.joins import lookup_join, split_by_bloom_filter, sparse_join
from basketrank.plans.scratch import materialize, scratch_scope
from basketrank.sources.stored_table import StoredTable

FINDINGS = "findings"

_BLOB, _RULES = "blob", "rules"
_LEDGER_SCHEMA = (
    f"{_BLOB} binary, {_RULES} array<string>, "
    f"{FINDINGS} array<struct<rule: string, start: long, end: long>>"
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of an ASCII ``pattern``.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition does."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}".encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        ]


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON web tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


class SecretLedger:
    """A ledger of scan results for ``rules``, stored at ``path``. Supports one writer at a time.

    A null text is treated as empty and has no findings. Texts of any length are scanned in full.
    Duplicate rows, multiple versions of one id and rows without an id each get their findings.
    Empty input returns no rows and leaves the ledger unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule")
        self._rules = {rule.version: rule for rule in rules}
        self._table = StoredTable(spark, path, _LEDGER_SCHEMA)

    def update(self, docs: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Results are appended atomically, so a failed scan is safe to retry.
        """
        blobs = docs.select(_content_hash(), text_or_empty())
        scanned = self._table.read().groupBy(_BLOB).agg(_collect_flattened(_RULES))
        current_rules = F.lit(list(self._rules))
        pending_rules = F.coalesce(F.array_except(current_rules, _RULES), current_rules)
        with scratch_scope(docs.sparkSession):
            pending = materialize(
                blobs.select(_BLOB)
                .distinct()
                .join(scanned, _BLOB, "left")
                .withColumn(_RULES, pending_rules)
                .where(F.size(_RULES) > 0)
            )
            n_pairs = pending.agg(F.sum(F.size(_RULES))).first()[0] or 0
            if n_pairs:
                # Blobs are deduplicated before the shuffle, so a hot key adds no cost.
                to_scan = (
                    split_by_bloom_filter(blobs, pending, _BLOB)[0]
                    .dropDuplicates([_BLOB])
                    .join(pending, _BLOB)
                )
                scan = partial(
                    _scan,
                    self._rules,
                    to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA)),
                )
                self._table.append(
                    to_scan.mapInArrow(scan, _LEDGER_SCHEMA), uuid.uuid4().hex
                )
        return n_pairs

    def scan(self, docs: DataFrame, id_cols: Sequence[str] = (DOC_ID,)) -> DataFrame:
        """Update the ledger and return each row's ``id_cols`` and ``findings``.

        ``findings`` holds ``kind, start, end``, sorted by start offset and then by rule order.

        :param id_cols: the columns that identify a text, such as path and revision. Other
            columns are dropped.
        """
        self.update(docs)
        hashed = materialize(
            docs.select(F.struct(*id_cols).alias(ROW), _content_hash())
        )
        joined = lookup_join(hashed, self._findings(), _BLOB, "left")
        return joined.select(
            f"{ROW}.*", F.coalesce(FINDINGS, F.array()).alias(FINDINGS)
        )

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Update the ledger and return all rows with their findings replaced by ``mask``.

        Overlapping findings share one mask. ``n_chars``, if present, is recomputed for redacted
        texts. All other values, including null texts, are unchanged.
        """
        self.update(docs)
        joined = sparse_join(
            docs.select(row_struct(), _content_hash()), self._findings(), _BLOB, "left"
        )
        row, masked = F.col(ROW), F.col("masked")
        redacted_row = row.withField(TEXT, masked)
        if N_CHARS in docs.columns:
            length = F.length(masked).cast(docs.schema[N_CHARS].dataType)
            redacted_row = redacted_row.withField(N_CHARS, length)
        return (
            joined.withColumn(
                "masked", _mask_findings(row[TEXT], F.col(FINDINGS), mask)
            )
            .select(F.when(masked.isNull(), row).otherwise(redacted_row).alias(ROW))
            .select(f"{ROW}.*")
        )

    def _findings(self) -> DataFrame:
        """Return ``blob, findings`` for blobs with at least one finding under the current rules."""
        findings = self._table.read().select(_BLOB, F.inline(FINDINGS))
        order = F.array_position(F.lit(list(self._rules)), F.col("rule")).cast("int")
        kind = F.get(F.lit([rule.kind for rule in self._rules.values()]), order - 1)
        entry = F.struct("start", order.alias("order"), "end", kind.alias("kind"))
        sorted_findings = F.transform(
            F.sort_array(F.collect_set(entry)),
            lambda f: F.struct(
                *(f[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        return materialize(
            findings.where(order > 0)
            .groupBy(_BLOB)
            .agg(sorted_findings.alias(FINDINGS))
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias(_BLOB)


def _collect_flattened(array_col: str) -> Column:
    return F.flatten(F.collect_list(array_col)).alias(array_col)


def _scan(
    rules: dict[str, Rule], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT, _BATCH_BYTES):
        pending = batch[_RULES].to_pylist()
        findings = [
            [
                (version, *span)
                for version in rule_versions
                for span in rules[version].spans(text)
            ]
            for text, rule_versions in zip(batch[TEXT].to_pylist(), pending)
        ]
        yield pa.record_batch(
            [batch[_BLOB].to_pylist(), pending, findings], schema=schema
        )


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Replace the sorted ``findings`` in ``text`` with ``mask``; return null if they are null.

    Only texts with findings are sent to Python. Built-in substring functions would rescan the text
    from the start for every finding, which takes quadratic time on a long dump of keys.
    """

    def mask_text(text: str, findings: list[dict]) -> str:
        unmasked_parts, end = [], 0
        for finding in findings:
            if finding["start"] >= end:
                unmasked_parts.append(text[end : finding["start"]])
            end = max(end, finding["end"])
        return mask.join([*unmasked_parts, text[end:]])

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        rows = (
            (raw_text.as_py(), spans.as_py())
            for raw_text, spans in zip(texts, findings)
        )
        return pa.array(
            [raw_text and mask_text(raw_text, spans) for raw_text, spans in rows],
            pa.string(),
        )

    return mask_batch(F.when(findings.isNotNull(), text), findings)
