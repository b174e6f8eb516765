"""License notice detection using conditional compression.

A block of text containing a notice compresses better when that notice is used as the dictionary.
Each candidate block is compressed once per template, with the template as a raw zstandard
dictionary, and templates are ranked by bytes saved. The top candidates are then aligned with the
block word by word to verify the match and extract the exact differences in wording.

Candidate blocks are taken around exact seed matches. A template that allows k edits is split into
k + 1 seeds, so every notice within the edit limit contains at least one seed unchanged.
"""

import difflib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from tenderlake.llm import arrays, corpus
from tenderlake.llm import license_templates as wordings
from tenderlake.llm.arrays import Batches
from tenderlake.llm.license_templates import TEMPLATES

MAX_TEMPLATE_BYTES = 8 << 20
MIN_SAVING = 0.25
MAX_CANDIDATE_TEMPLATES = 8

# Shorter templates must match exactly, since one edit changes their meaning ("All rights waived").
MIN_FUZZY_MATCH_WORDS = 5

# Negative levels leave unmatched bytes uncompressed, so savings do not depend on surrounding text.
_COMPRESSION_LEVEL = -1
_WORD_PATTERN = re.compile(r"\w+(?:\.\d+)*(?:['’][tT]\b)?")
_MARK = "\x00"

# With many more seeds per pattern, or with case folding, RE2's automaton exceeds its memory budget.
_CUES_PER_PATTERN = 100

# A statement ends at sentence-ending punctuation, a semicolon, a blank line or "but".
_STATEMENT_END_PATTERN = re.compile(r"[.!?;]\s|\n\W*?\n|\bbut\b")
_CHANGE_TYPE = pa.struct([("expected", pa.string()), ("found", pa.string())])
_NOTICE_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("saved_bytes", pa.int32()),
        ("changes", pa.list_(_CHANGE_TYPE)),
    ]
)

Span = tuple[int, int]


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    max_changed: float = 0.15,
    min_saving: float = MIN_SAVING,
    max_candidates: int = MAX_CANDIDATE_TEMPLATES,
) -> DataFrame:
    """Find license notices in each document's full text. `templates` are (license, text) pairs.

    Matching ignores case, punctuation and line breaks. Up to a `max_changed` fraction of a
    template's words may be substituted, inserted or deleted, unless the edit affects a number or a
    significant word such as "not". Templates with at least `MIN_FUZZY_MATCH_WORDS` words allow at
    least one edit whenever `max_changed` is above 0. A granting verb may only be replaced by a
    known synonym. Notices negated in their own sentence, as in "this file is not licensed under
    ...", are ignored.

    A template is a candidate for a block if it saves at least a `min_saving` fraction of the bytes
    it saves on its own text and all of its significant words are present. The top `max_candidates`
    are aligned with the block.

    Returns one row per input row: `doc_id`, `text_hash`, `licenses` (distinct and sorted) and
    `notices` in text order. Each notice has a `license`, character offsets `start` and `end`
    (exclusive), `saved_bytes` and its `changes` from the template. Null and empty texts have no
    notices. If several templates match the same words, the one with the most matching words is
    chosen, with ties broken by template order.
    """
    if (
        not all(_WORD_PATTERN.search(text) for _, text in templates)
        or not 0 <= max_changed < 1
    ):
        raise ValueError("every template needs a word that no allowed edit removes")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates go to every task, and need 1 to {MAX_TEMPLATE_BYTES} bytes"
        )

    def scan_partition(batches: Batches) -> Batches:
        scanner = _Scanner(templates, max_changed, min_saving, max_candidates)
        for batch in arrays.split_batches(batches):
            yield pa.record_batch(
                {"doc": batch["doc"], "notices": scanner.notices(batch["text"])}
            )

    schema = f"doc {corpus.DOC_KEY_SCHEMA}, notices array<{from_arrow_type(_NOTICE_TYPE).simpleString()}>"
    licenses = sort_array(array_distinct("notices.license")).alias("licenses")
    return (
        corpus.select_keyed_texts(docs_df)
        .mapInArrow(scan_partition, schema)
        .select("doc.*", licenses, "notices")
    )


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, raw_dict, write_content_size=False, write_dict_id=False
    )


def _encode_padded_words(words: Sequence[str]) -> bytes:
    """Encode words with trailing spaces, since the compressor skips matching in the last bytes."""
    return f" {' '.join(words)}{' ' * 8}".encode()


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[str]
    decisive: frozenset[str]
    compressor: zstandard.ZstdCompressor
    full_saving: int


@dataclass(frozen=True)
class _Match:
    template: int
    first: int
    end: int
    matching_words: int
    saved_bytes: int
    changes: list[dict[str, str]]

    def rank(self) -> tuple[int, int, int]:
        return -self.matching_words, self.template, self.first


class _Scanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        max_changed: float,
        min_saving: float = MIN_SAVING,
        max_candidates: int = MAX_CANDIDATE_TEMPLATES,
    ) -> None:
        self.max_changed = max_changed
        self.min_saving = min_saving
        self.winners = max_candidates
        self.plain = _build_compressor()
        self.templates = []
        seeds = set()
        for license_id, text in templates:
            words = _WORD_PATTERN.findall(text.lower())
            encoded = _encode_padded_words(words)
            compressor = _build_compressor(encoded)
            saved_bytes = len(self.plain.compress(encoded)) - len(
                compressor.compress(encoded)
            )
            significant_words = frozenset(filter(_is_significant, words))
            self.templates.append(
                _Template(
                    license_id,
                    words,
                    significant_words,
                    compressor,
                    max(1, saved_bytes),
                )
            )
            for seed in np.array_split(words, self._allowed(words) + 1):
                seeds.add(r"\W+".join(map(re.escape, seed)))
        self.cues = [
            "|".join(batch) for batch in batched(sorted(seeds), _CUES_PER_PATTERN)
        ]
        self.reach = max(
            len(template.words) + self._allowed(template.words)
            for template in self.templates
        )
        # Consumes more than `reach` words and stops at whitespace, on forward or reversed text.
        self.margin = re.compile(rf"(?:\W*+\w\S*+){{0,{self.reach + 1}}}")

    def notices(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's notices, tokenizing only around seeds to save memory on long texts."""
        notices_by_row = [[] for _ in range(len(texts))]
        for row, seeds in self._cues(texts).items():
            text = texts[row].as_py()
            for region, region_seeds in self._regions(text, sorted(seeds)):
                notices_by_row[row] += self._within(text, region, region_seeds)
        return pa.array(notices_by_row, pa.list_(_NOTICE_TYPE))

    def _allowed(self, words: list[str]) -> int:
        """Return the maximum number of edits allowed for a template with these words."""
        lower_bound = int(self.max_changed > 0 and len(words) >= MIN_FUZZY_MATCH_WORDS)
        return max(lower_bound, int(self.max_changed * len(words)))

    def _cues(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return seed spans by row index. Arrow finds and delimits the matches in linear time."""
        seeds_by_row, texts = {}, pc.utf8_lower(texts)
        for pattern in self.cues:
            rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
            sanitized = pc.replace_substring(texts.take(rows), _MARK, " ")
            delimited = pc.replace_substring_regex(
                sanitized, pattern, rf"{_MARK}\0{_MARK}"
            )
            for row, text in zip(rows.to_pylist(), delimited.to_pylist()):
                offsets = accumulate(map(len, text.split(_MARK)[:-1]))
                seeds_by_row.setdefault(row, []).extend(batched(offsets, 2))
        return seeds_by_row

    def _regions(self, text: str, seeds: list[Span]) -> list[tuple[Span, list[Span]]]:
        """Merge the blocks around seeds into disjoint character spans, each with its seeds."""
        reversed_text, regions = text[::-1], []
        for seed in seeds:
            start = (
                len(text) - self.margin.match(reversed_text, len(text) - seed[0]).end()
            )
            end = self.margin.match(text, seed[1]).end()
            region_seeds = []
            if regions and start <= regions[-1][0][1]:
                (start, prev_end), region_seeds = regions.pop()
                end = max(end, prev_end)
            region_seeds.append(seed)
            regions.append(((start, end), region_seeds))
        return regions

    def _within(self, text: str, region: Span, seeds: list[Span]) -> list[dict]:
        """Return the non-negated notices in a region.

        Each block extends the maximum notice length to either side of a seed word. Matched words
        are blanked out so that they cannot match again.
        """
        tokens = list(_WORD_PATTERN.finditer(text, *region))
        words = [token[0].lower() for token in tokens]
        token_ends = [token.end() for token in tokens]
        seed_ranges = (
            range(bisect_right(token_ends, a), bisect_left(token_ends, b) + 1)
            for a, b in seeds
        )
        notices = []
        for seed_idx in sorted(set().union(*seed_ranges) - {len(words)}):
            block_start = max(0, seed_idx - self.reach)
            if words[seed_idx] and (
                match := self._best(
                    words[block_start : seed_idx + self.reach], seed_idx - block_start
                )
            ):
                first = block_start + match.first
                end = block_start + match.end
                words[first:end] = [""] * (end - first)
                notices.append(
                    {
                        "license": self.templates[match.template].license,
                        "start": tokens[first].start(),
                        "end": token_ends[end - 1],
                        "saved_bytes": match.saved_bytes,
                        "changes": match.changes,
                    }
                )
        notices.sort(key=lambda notice: notice["start"])
        context_starts = [region[0], *(notice["end"] for notice in notices)]
        return [
            notice
            for notice, start in zip(notices, context_starts)
            if not _is_negated(notice, text, start)
        ]

    def _best(self, block: list[str], seed_idx: int) -> _Match | None:
        """Return the best template match covering the word at `seed_idx`, or None.

        Each template is scored on the window that a notice of its length could cover around the
        seed. Savings are normalized by what the template saves on its own text, so short templates
        are not penalized. A match that does not cover the seed may be truncated at the block
        boundary, so it is skipped here and found through its own seed.
        """
        baseline_sizes, candidates = {}, []
        for template_idx, template in enumerate(self.templates):
            max_words = len(template.words) + self._allowed(template.words)
            window = slice(max(0, seed_idx - max_words + 1), seed_idx + max_words)
            encoded = _encode_padded_words(block[window])
            if encoded not in baseline_sizes:
                baseline_sizes[encoded] = len(self.plain.compress(encoded))
            saved_bytes = baseline_sizes[encoded] - len(
                template.compressor.compress(encoded)
            )
            if saved_bytes >= self.min_saving * template.full_saving:
                candidates.append(
                    (
                        -min(1, saved_bytes / template.full_saving),
                        -saved_bytes,
                        template_idx,
                        window,
                    )
                )
        matches = (
            self._confirm(template_idx, block[window], window.start, -saved_bytes)
            for _, saved_bytes, template_idx, window in sorted(candidates)
            if self.templates[template_idx].decisive <= set(block[window])
        )
        top_matches = islice(matches, self.winners)
        covering_matches = (
            match
            for match in top_matches
            if match and match.first <= seed_idx < match.end
        )
        return min(covering_matches, key=_Match.rank, default=None)

    def _confirm(
        self, template_idx: int, words: list[str], offset: int, saved_bytes: int
    ) -> _Match | None:
        expected = self.templates[template_idx].words
        edits, first, end = _align(expected, words)
        if edits > self._allowed(expected) or not all(words[first:end] or [""]):
            return None
        found, changes = words[first:end], []
        for tag, *bounds in difflib.SequenceMatcher(
            None, expected, found, False
        ).get_opcodes():
            if tag != "equal":
                old = expected[bounds[0] : bounds[1]]
                new = found[bounds[2] : bounds[3]]
                if _changes_meaning(expected[: bounds[0]][-1:], old, new):
                    return None
                changes.append({"expected": " ".join(old), "found": " ".join(new)})
        return _Match(
            template_idx,
            offset + first,
            offset + end,
            len(expected) - edits,
            saved_bytes,
            changes,
        )


def _is_significant(word: str) -> bool:
    return word in wordings.SIGNIFICANT_WORDS or bool(re.search(r"\d|n['’]t$", word))


def _changes_meaning(preceding: list[str], old: list[str], new: list[str]) -> bool:
    """Return whether replacing `old` with `new` after the `preceding` word changes the meaning."""
    granting_verbs = wordings.GRANTING_VERBS.intersection(old)
    return bool(
        any(map(_is_significant, old + new))
        or wordings.SIGNIFICANT_BIGRAMS.intersection(pairwise(preceding + old))
        or (granting_verbs and wordings.GRANTING_SYNONYMS.isdisjoint(new))
    )


def _is_negated(notice: dict, text: str, context_start: int) -> bool:
    """Return whether a notice is negated by its statement, ignoring text before `context_start`.

    A negation anywhere earlier in the statement invalidates a grant. For "all rights reserved" it
    must be adjacent, so "Do not copy, all rights reserved" still counts as a notice.
    """
    prefix = " ".join(
        _STATEMENT_END_PATTERN.split(text[context_start : notice["start"]].lower())[
            -1
        ].split()
    )
    anchor = "$" if notice["license"] == wordings.ALL_RIGHTS_RESERVED else ""
    negation_after = re.compile(wordings.NEGATION_AFTER_PATTERN, re.IGNORECASE).match(
        text, notice["end"]
    )
    return bool(
        re.search(f"(?:{wordings.NEGATION_BEFORE_PATTERN}){anchor}", prefix)
        or negation_after
    )


def _align(expected: list[str], words: list[str]) -> tuple[int, int, int]:
    """Return (word edit distance, start, end) for the span of `words` closest to `expected`.

    Each dynamic programming cell stores edits * scale + start, so taking a minimum also propagates
    the span's start. Ties prefer the longer span, so that a changed first or last word is reported
    as a substitution.
    """
    scale = len(words) + 1
    positions = np.arange(scale)
    word_array = np.array(words, dtype=object)
    row = positions
    for word in expected:
        prev_row, row = row, row + scale
        row[1:] = np.minimum(row[1:], prev_row[:-1] + scale * (word_array != word))
        row = np.minimum.accumulate(row - scale * positions) + scale * positions
    end = len(words) - int((row // scale)[::-1].argmin())
    return *divmod(int(row[end]), scale), end
