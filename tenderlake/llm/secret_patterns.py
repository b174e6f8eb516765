"""Regex rules for detecting candidate credentials in text."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "rule": pa.int32(),
        "end": pa.int64(),
        "match_start": pa.int64(),
        "fingerprint": pa.string(),
        "looks_random": pa.bool_(),
    }
)

# Substrings that mark a value as a placeholder rather than a real secret.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx|123456789",
    re.IGNORECASE,
)
_MIN_BITS_PER_CHARACTER = 2.5


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Matches are leftmost-first and non-overlapping.

    The candidate is the last capture group, or the full match if there are no groups. Candidates
    shorter than `min_length` characters are dropped. The pattern must work in both RE2 and Python's
    `re`, and uses ASCII letters and character classes. Rules that are not `certain` also match
    harmless strings, so their candidates count only if the corpus ties them to a specific owner.
    """

    kind: str
    pattern: str
    min_length: int = 1
    certain: bool = True

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield each candidate's (start, end) offsets, in code points."""
        return ((start, end) for _, start, end in self.matches(text))

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (full match start, candidate start, candidate end) offsets, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= self.min_length:
                yield match.start(), start, end


# Credential assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# Tokens with documented vendor prefixes, JWTs, private key bodies, passwords in URLs, bearer
# tokens and any other long key-like strings.
EXTENDED_RULES = (
    Rule(
        "issued",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    Rule(
        "private_key",
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+((?:[\w+/]{16,}\r?\n)*[\w+/=]+)",
    ),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]{6,})@", certain=False),
    Rule("bearer", r"\bBearer +([\w+/.=-]{16,})", certain=False),
    Rule("opaque", r"[\w+-]{32,}={0,2}", certain=False),
)

RULES = BASE_RULES + EXTENDED_RULES


def looks_random(value: str) -> bool:
    """Return whether a value has high entropy, mixes letters and digits and isn't a placeholder."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(freq * math.log2(freq) for freq in frequencies)
    is_mixed = re.search("[0-9]", value) and re.search("[A-Za-z]", value)
    return bool(
        is_mixed
        and entropy >= _MIN_BITS_PER_CHARACTER
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def find_candidates(texts: pa.Array, rules: Sequence[Rule]) -> pa.ListArray:
    """Return each text's candidates, sorted by `start` and then `rule` (the index into `rules`).

    Arrow prefilters the texts in linear time, so Python scans only those that match the rule.
    """
    candidates = [[] for _ in range(len(texts))]
    for rule_idx, rule in enumerate(rules):
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            text = texts[row].as_py()
            for match_start, start, end in rule.matches(text):
                value = text[start:end]
                fingerprint = hashlib.sha256(value.encode()).hexdigest()
                candidates[row].append(
                    (
                        start,
                        rule_idx,
                        end,
                        match_start,
                        fingerprint,
                        looks_random(value),
                    )
                )
    return pa.array(
        map(sorted, candidates), pa.list_(CANDIDATE_TYPE), size=len(candidates)
    )
