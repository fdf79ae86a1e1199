"""License notice detection using prioritized regex rules.

A keyword prefilter selects the candidate rules for each text. When detections overlap, the higher priority takes
precedence. At equal priority, a detection contained in a longer one is suppressed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from calmroads.llm.corpus import select_texts
from calmroads.llm.license_rules import RULES, LicenseRule
from calmroads.llm.text import ASCII_FOLD_TABLE, split_batches
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(LicenseRule.__module__)

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "priority": pa.int32(),
        "confidence": pa.float64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class LicenseScanner:
    """Matches texts against a list of license rules indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self.rules = rules
        self.by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword[keyword.encode()].append(rule_id)
        self.keywords = frozenset(self.by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """Return the word count and the detections, sorted by position in the text."""
        words = text.translate(ASCII_FOLD_TABLE).split()
        rule_ids = sorted(
            {
                rule_id
                for word in self.keywords.intersection(words)
                for rule_id in self.by_keyword[word]
            }
        )
        if not rule_ids:
            return len(words), []
        normalized_text = b" ".join([b"", *words, b""])
        detections = [
            detection
            for rule_id in rule_ids
            for detection in _match_rule(self.rules[rule_id], normalized_text)
        ]
        _suppress_overlaps(detections)
        return len(words), sorted(
            detections, key=lambda detection: detection["first_word"]
        )


def _match_rule(rule: LicenseRule, normalized_text: bytes) -> Iterator[dict]:
    byte_offset, first_word = 0, 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), normalized_text):
        first_word += normalized_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        span = {"first_word": first_word, "end_word": first_word + match[0].count(b" ")}
        yield {
            "label": rule.label,
            "priority": rule.priority,
            "confidence": rule.confidence,
            **span,
        }


def _suppress_overlaps(detections: list[dict]) -> None:
    """Suppress detections that overlap a higher-priority accepted detection or are contained in any accepted one."""
    accepted = defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-d["priority"], d["first_word"] - d["end_word"])
    ):
        span = range(detection["first_word"], detection["end_word"])
        outranked = any(
            other["priority"] > detection["priority"]
            for pos in span
            for other in accepted[pos]
        )
        detection["suppressed"] = outranked or any(
            other["end_word"] >= span.stop for other in accepted[span.start]
        )
        if not detection["suppressed"]:
            for pos in span:
                accepted[pos].append(detection)


def _scan(
    rules: Sequence[LicenseRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner(rules)
    for batch in split_batches(batches):
        n_words, detections = zip(
            *map(scanner.scan, batch["text"].cast(pa.binary()).to_pylist())
        )
        yield pa.record_batch(
            [batch["doc_id"], list(n_words), list(detections)], schema=_SCAN_SCHEMA
        )


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``n_words`` and all ``detections``, without a shuffle.

    Each detection contains its rule's ``label``, ``priority`` and ``confidence``, the word span from ``first_word``
    (inclusive) to ``end_word`` (exclusive), and a ``suppressed`` flag. Words are runs of ASCII letters, digits and
    non-ASCII characters.

    Null and empty texts have zero words. Rows are scanned independently, so duplicate rows produce duplicate results
    and null IDs are preserved. Ties between detections are broken in favor of the earlier rule. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    return select_texts(docs).mapInArrow(
        partial(_scan, rules), from_arrow_schema(_SCAN_SCHEMA)
    )
