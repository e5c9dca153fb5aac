"""License detection using conditional compression.

A text block that contains a template compresses much better with that template as the compression dictionary.
Templates are ranked by bytes saved, and the highest-ranked one that passes a word-level comparison is selected.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens.llm.batches import slice_text_batches
from wagelens.llm.corpus import select_texts
from wagelens.llm.license_templates import TEMPLATES
from wagelens.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

LICENSE_KEYWORD_PATTERN = (
    "licen[sc]|copyright|rights|permission|distribut|released|warrant|liab|damage"
)

_FINDINGS_SCHEMA = (
    "doc_id long, findings array<struct<license: string, start: int, end: int, saved_bytes: int, similarity: double, "
    "differences: array<struct<expected: string, found: string>>, negated: boolean>>"
)
# Matches a list number at the start of a line (skipped), an SPDX identifier, or a word with optional version decimals.
_WORD_PATTERN = re.compile(
    r"^[^\w\n]*\d[.)](?=[ \t])|(?<=-(?i:identifier):)[ \t(]*([\w.+-]*[\w+])|([^\W_]+(?:\.\d+)*)",
    re.MULTILINE,
)
_CANONICAL_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "v": "version",
}
# English negation words. "No" before a digit means "number" and is excluded.
_NEGATION_PATTERN = re.compile(
    r"\b(?:not|never|neither|nor|none|nothing|cannot|no(?!\.?\s*\d))\b|n['’]t\b",
    re.IGNORECASE,
)
# Negation scope ends at a sentence or clause boundary, a blank line, or a line that starts with a capital letter.
_CLAUSE_END_PATTERN = re.compile(
    r"""[.!?;:]["')]*\s|\b(?i:and|but)\b|\n(?=[^\w\n]*[\nA-Z])"""
)
_NOTICE_WORDS = 20
_NAME_WORDS = 12

Words = tuple[str, ...]


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]
    negated: bool = False

    @property
    def merit(self) -> float:
        return (self.end - self.start) * (2 * self.similarity - 1)

    def is_fragment_of(self, other: "Finding") -> bool:
        return (
            other.start <= self.start
            and self.end <= other.end
            and 2 * self.merit < other.merit
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, the sorted `licenses` matched exactly anywhere in its text, and all `findings`.

    `templates` holds (license, text) pairs, and each text must contain a match for the keyword regex `cues`. The words
    around keyword matches form a candidate block if they share a trigram with any template. Matching ignores case,
    punctuation, line breaks and list numbers, and a name may replace a template's `<placeholder>`.

    Each finding has a `license`, `start` and `end` offsets in code points, `saved_bytes`, `similarity`, the
    `differences` between expected and actual words, and whether it is `negated` within its clause. Fuzzy and negated
    matches are excluded from `licenses`. Fuzzy matches must reach `min_similarity`. Notices under 20 words must match
    exactly, since changing one word can identify a different license.

    Texts are never truncated, and null or empty texts have no findings. Every row is scanned, including duplicates and
    rows with null ids. Ties in bytes saved are broken by template order. Other columns are ignored, empty input returns
    no rows, and no shuffle is required.
    """
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    template_pairs = [tuple(template) for template in templates]
    if undetectable_licenses := [
        name
        for name, wording in template_pairs
        if not re.search(cues, wording, re.IGNORECASE)
    ]:
        raise ValueError(
            f"No cue occurs in the wording of {', '.join(undetectable_licenses)}."
        )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(template_pairs, cues, min_similarity)
        for batch in slice_text_batches(batches):
            keyword_mask = pc.match_substring_regex(
                batch["text"], cues, ignore_case=True
            ).to_pylist()
            findings = [
                scanner.scan(text.as_py()) if has_keyword else []
                for text, has_keyword in zip(batch["text"], keyword_mask)
            ]
            yield pa.record_batch([batch["doc_id"], findings], to_arrow_schema(schema))

    exact_matches = F.filter(
        "findings",
        lambda finding: (F.size(finding.differences) == 0) & ~finding.negated,
    )
    findings_df = spread(select_texts(docs)).mapInArrow(scan_partition, schema)
    return findings_df.select(
        "doc_id",
        F.sort_array(F.array_distinct(exact_matches["license"])).alias("licenses"),
        "findings",
    )


class LicenseScanner:
    """Per-task license scanner that holds one compressor per template."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], cues: str, min_similarity: float
    ):
        self._cue = re.compile(cues, re.IGNORECASE)
        self._licenses = [name for name, _ in templates]
        self._wordings = [_tokenize(wording)[0] for _, wording in templates]
        self._slots = [_find_placeholder_ranges(wording) for _, wording in templates]
        self._word_counts = [Counter(wording) for wording in self._wordings]
        self._thresholds = [
            min_similarity if len(wording) >= _NOTICE_WORDS else 1
            for wording in self._wordings
        ]
        self._longest = max(map(len, self._wordings))
        self._phrase_words = min(3, *map(len, self._wordings))
        self._phrases = {
            ngram for wording in self._wordings for ngram in self._phrases_in(wording)
        }
        self._reach = max(map(self._farthest_from_cue, self._wordings))
        # Zstandard parses differently without a dictionary, so the baseline uses a dummy one that matches nothing.
        self._plain = _build_compressor(("\0" * 8,))
        self._primed = [_build_compressor(wording) for wording in self._wordings]
        self._best_in = lru_cache(maxsize=256)(self._best_in)

    def scan(self, text: str) -> list[Finding]:
        """Return the non-overlapping findings in a text, sorted by position."""
        words, spans = _tokenize(text)
        findings, covered = [], bytearray(len(words))
        candidates = [
            finding
            for start, end in self._blocks(words)
            for finding in self._all_in(words, start, end)
        ]
        for finding in sorted(candidates, key=lambda finding: -finding.merit):
            if not any(covered[finding.start : finding.end]):
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(
                    finding._replace(
                        start=spans[finding.start][0], end=spans[finding.end - 1][1]
                    )
                )
        return (
            _mark_negations(text, sorted(findings, key=lambda finding: finding.start))
            if findings
            else []
        )

    def _blocks(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords, splitting long ones into windows that overlap by at least a full template."""
        intervals: list[list[int]] = []
        for position in self._cue_places(words):
            start = max(position - self._reach, 0)
            end = min(position + self._reach + 1, len(words))
            if intervals and start <= intervals[-1][1]:
                intervals[-1][1] = end
            else:
                intervals.append([start, end])
        for start, end in intervals:
            for window_start in range(
                start, max(end - 2 * self._longest, start + 1), self._longest
            ):
                yield window_start, min(window_start + 3 * self._longest, end)

    def _all_in(self, words: Words, start: int, end: int) -> Iterator[Finding]:
        """Yield the best finding in a block, then repeat on the remaining ranges before and after it."""
        stack = [(start, end)]
        while stack:
            start, end = stack.pop()
            block = words[start:end]
            if not self._phrases.isdisjoint(self._phrases_in(block)) and (
                best := self._best_in(block)
            ):
                match_start = start + best.start
                match_end = start + best.end
                yield best._replace(start=match_start, end=match_end)
                stack += [(start, match_start), (match_end, end)]

    def _best_in(self, block: Words) -> Finding | None:
        """Return the highest-ranked exact template match in the block, falling back to the highest-ranked fuzzy match.

        A notice that is only a fragment of a higher-ranked fuzzy match does not count as an exact match.
        """
        baseline_size = _size(self._plain, block)
        saved_bytes = [
            baseline_size - _size(compressor, block) for compressor in self._primed
        ]
        matcher = SequenceMatcher(None, (), block, autojunk=False)
        word_counts = Counter(block)
        fuzzy_matches = []
        for index in sorted(range(len(saved_bytes)), key=lambda i: -saved_bytes[i]):
            is_candidate = (
                self._similarity_bound(word_counts, index) >= self._thresholds[index]
            )
            if is_candidate and (
                finding := self._confirm(matcher, index, saved_bytes[index])
            ):
                if finding.differences:
                    fuzzy_matches.append(finding)
                elif not any(map(finding.is_fragment_of, fuzzy_matches)):
                    return finding
        return next(iter(fuzzy_matches), None)

    def _similarity_bound(self, word_counts: Counter[str], number: int) -> float:
        """Return an upper bound on similarity to the template, assuming all shared words are contiguous and in order."""
        template_counts = self._word_counts[number]
        overlap = sum(
            min(template_counts[word], word_counts[word])
            for word in template_counts.keys() & word_counts.keys()
        )
        return (
            2
            * overlap
            / max(
                len(self._wordings[number])
                - sum(map(len, self._slots[number]))
                + overlap,
                1,
            )
        )

    def _confirm(
        self, matcher: SequenceMatcher, number: int, saved_bytes: int
    ) -> Finding | None:
        wording, block = self._wordings[number], matcher.b
        matcher.set_seq1(wording)
        if not (runs := _find_densest_matches(matcher.get_matching_blocks()[:-1])):
            return None
        start = runs[0].b
        end = runs[-1].b + runs[-1].size
        gaps = []
        for prev_run, next_run in zip(
            [Match(0, start, 0), *runs], [*runs, Match(len(wording), end, 0)]
        ):
            gap_start, found = (
                prev_run.a + prev_run.size,
                block[prev_run.b + prev_run.size : next_run.b],
            )
            in_placeholder = any(
                span.start <= gap_start and next_run.a <= span.stop
                for span in self._slots[number]
            )
            if (
                not in_placeholder
                or len(found) > _NAME_WORDS
                or _NEGATION_PATTERN.search(" ".join(found))
            ):
                gaps.append((wording[gap_start : next_run.a], found))
        num_matched = 2 * sum(run.size for run in runs)
        similarity = num_matched / (
            num_matched + sum(len(expected) + len(found) for expected, found in gaps)
        )
        if similarity < self._thresholds[number]:
            return None
        differences = [
            (" ".join(expected), " ".join(found))
            for expected, found in gaps
            if expected or found
        ]
        return Finding(
            self._licenses[number], start, end, saved_bytes, similarity, differences
        )

    def _phrases_in(self, words: Words) -> Iterator[Words]:
        return zip(*[words[offset:] for offset in range(self._phrase_words)])

    def _cue_places(self, words: Words) -> list[int]:
        return [
            position for position, word in enumerate(words) if self._cue.search(word)
        ]

    def _farthest_from_cue(self, wording: Words) -> int:
        positions = self._cue_places(wording)
        return max(
            positions[0],
            len(wording) - 1 - positions[-1],
            *[(right - left) // 2 for left, right in pairwise(positions)],
        )


def _tokenize(text: str) -> tuple[Words, list[tuple[int, int]]]:
    """Return a text's normalized words and their character spans."""
    matches = [match for match in _WORD_PATTERN.finditer(text) if match.lastindex]
    words = (match[match.lastindex].lower().removesuffix(".0") for match in matches)
    return tuple(_CANONICAL_WORDS.get(word, word) for word in words), [
        match.span(match.lastindex) for match in matches
    ]


def _find_placeholder_ranges(wording: str) -> list[range]:
    """Return the word index range of each angle-bracketed placeholder."""
    starts = [start for start, _ in _tokenize(wording)[1]]
    return [
        range(*[bisect_left(starts, offset) for offset in match.span()])
        for match in re.finditer("<[^<>]*>", wording)
    ]


def _mark_negations(text: str, findings: list[Finding]) -> list[Finding]:
    """Flag findings that follow a negation in the same clause."""
    match_offsets = [
        [-1, *[match.start() for match in pattern.finditer(text)]]
        for pattern in (_NEGATION_PATTERN, _CLAUSE_END_PATTERN)
    ]

    def is_negated(finding: Finding) -> bool:
        last_negation, last_clause_end = (
            offsets[bisect_left(offsets, finding.start) - 1]
            for offsets in match_offsets
        )
        return last_negation > last_clause_end

    return [finding._replace(negated=is_negated(finding)) for finding in findings]


def _find_densest_matches(runs: list[Match]) -> list[Match]:
    """Return the consecutive runs that maximize matched words minus a gap penalty, discarding the rest as noise."""
    best_runs, best_score, start, score = [], 0, 0, 0
    for i, run in enumerate(runs):
        score -= (run.b - runs[i - 1].b - runs[i - 1].size) / 2 if i else 0
        if score <= 0:
            start, score = i, 0
        score += run.size
        if score > best_score:
            best_runs, best_score = runs[start : i + 1], score
    return best_runs


def _build_compressor(wording: Words) -> zstandard.ZstdCompressor:
    # Lower levels and shorter matches pick up coincidental repeats, adding noise to the savings of short templates.
    params = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=4096 + 32 * len(wording), min_match=6
    )
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(wording), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _size(compressor: zstandard.ZstdCompressor, words: Words) -> int:
    return len(compressor.compress(_encode_words(words)))


def _encode_words(words: Words) -> bytes:
    return f" {' '.join(words)} ".encode()
