"""Small synthetic corpora and naive reference implementations for testing the operators."""

import random
import re
import unicodedata
from collections import Counter
from itertools import accumulate, combinations

import numpy as np

Texts = dict[int, str]

_SYLLABLES = [
    "an",
    "be",
    "ción",
    "de",
    "eau",
    "für",
    "gé",
    "ha",
    "ing",
    "jo",
    "ka",
    "ly",
    "mo",
    "ñu",
    "or",
    "th",
]

# Synthetic texts covering whitespace variants, composed and decomposed accents, special tokens and control characters.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "  leading and trailing  \n",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand \x1c\x1f separators\x85too",
    "no-break\u00a0space \u00a0 \u2003em \u3000wide \u1680ogham \u2028line \u180e mongolian \u200b zero",
    "cafe\u0301 café \u0301lone İstanbul ΟΔΟΣ ǅ ß ﬁ",
    "It's they'RE 'll 12345 3.14 ½ ٣ ... !!! -- a'",
    "<|endoftext|> mid<|endoftext|>dle  <|startoftext|>\n<|ENDOFTEXT|> <|endof text|>",
    "日本語のテキスト 한국어 😀👨\u200d👩\u200d👧 𝒳 \x00 nul \ufffd <\x0b> <\x0b",
]


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text with nine words per sentence and five sentences per line."""
    tokens = words(num_words, seed)
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 5]) for start in range(0, len(sentences), 5)
    )


def ids_of(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def reference_split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_exact_duplicates(texts: Texts) -> list[tuple[int, int, int, bool]]:
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def reference_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    tokens = reference_split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        }
        if tokens
        else set()
    )


def reference_connected_components(
    texts: Texts, width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int, int]]:
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and b
            and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
        ):
            merged = components[id_a] | components[id_b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    ]


def reference_substring_dedup(
    texts: Texts, min_bytes: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's maximal removed spans and remaining bytes after substring deduplication."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + min_bytes]
        for data in encoded.values()
        for pos in range(len(data) - min_bytes + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if counts[data[pos : pos + min_bytes]] > 1:
                duplicate_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def reference_duplicate_passages(
    texts: Texts, min_words: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's maximal byte spans covered by previously seen n-grams of ``min_words`` words.

    Spans include trailing whitespace other than carriage returns and line feeds.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        offsets = list(
            accumulate((len(character.encode()) for character in text), initial=0)
        )
        matches = list(re.finditer(r"(\S+)[^\S\r\n]*", text))
        tokens = [
            unicodedata.normalize("NFKC", match[1]).casefold() for match in matches
        ]
        duplicate_mask = bytearray(offsets[-1])
        for pos in range(len(tokens) - min_words + 1):
            if (ngram := " ".join(tokens[pos : pos + min_words])) in seen:
                start = offsets[matches[pos].start()]
                end = offsets[matches[pos + min_words - 1].end()]
                duplicate_mask[start:end] = b"\1" * (end - start)
            seen.add(ngram)
        results[doc_id] = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
    return results
