"""Naive single-machine reference implementations of the text operators. Documents are (doc_id, text) pairs."""

import base64
import re
import zlib
from collections import Counter
from functools import cache
from hashlib import sha256
from html import unescape
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tallyroom.llm.byte_bpe import SPLIT_PATTERN
from tallyroom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tallyroom.llm.tasks import get_vocabulary_path

Documents = list[tuple[int | None, str | None]]


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_summary(docs: Documents) -> list[tuple]:
    def summarize_spans(spans: list[tuple]) -> tuple:
        counts = Counter(kind for kind, _, _ in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256_hex(",".join("%s:%d:%d" % span for span in spans)),
        )

    return [
        (doc_id, *summarize_spans(find_secret_spans(text))) for doc_id, text in docs
    ]


def repeated_byte_masks(texts: list[bytes], window_size: int) -> list[np.ndarray]:
    """Return a mask per text marking the bytes covered by a window that occurs more than once in the corpus."""
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = True
    return masks


def repeat_summary(docs: Documents, window_size: int = 400) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    rows = []
    for (doc_id, _), text, mask in zip(
        docs, texts, repeated_byte_masks(texts, window_size)
    ):
        deduplicated = np.frombuffer(text, np.uint8)[~mask].tobytes()
        rows.append(
            (
                doc_id,
                len(text),
                int(mask.sum()),
                sum(is_repeated for is_repeated, _ in groupby(mask.tolist())),
                sha256_hex(deduplicated),
            )
        )
    return rows


def build_token_index(
    docs: Documents, vocabulary: str = WORD_VOCABULARY
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in docs
    ]
    summaries = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    ]
    rows, offset = [], 0
    for doc_id, count, checksum in sorted(
        summaries, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        rows.append((doc_id, offset, count, checksum))
        offset += count
    return rows


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def simhash_groups(docs: Documents) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    docs_with_ids = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {
        components[fingerprint]: doc_id for doc_id, fingerprint in docs_with_ids
    }
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def extract_article_text(html: str | None) -> str:
    """Extract the article text, assuming the ``<article>`` element holds the whole article and nothing else."""
    article_match = re.search("<article>(.*)</article>", html or "", re.DOTALL)
    blocks = re.split("</?(?:p|h1)>", article_match[1]) if article_match else []
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


@cache
def byte_pair_encoding() -> tiktoken.Encoding:
    lines = Path(get_vocabulary_path(BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def byte_pair_summary(docs: Documents) -> list[tuple]:
    encoded = (
        (doc_id, text or "", byte_pair_encoding().encode_ordinary(text or ""))
        for doc_id, text in docs
    )
    return [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
