"""Text encoding with a ``tokenizers`` file, caching token ids per word when it is safe to do so."""

import os
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Per-worker cache limits. Frequent words appear early, so a full cache stops accepting entries instead of evicting.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_CHARS = 40

_WORD_BATCH_SIZE = 4096
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 words... \r\nÉt\x0bé \x0c"


class WordTokenizer:
    """Encodes text as token ids packed as unsigned ``id_type`` integers, without the tokenizer's enclosing special tokens."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(*self._tokenizer.get_vocab().values(), end_id) + 1
        self.id_type = "H" if self.id_count <= 1 << 16 else "I"
        self._end = array(self.id_type, [end_id]).tobytes()
        self._known: dict[str, bytes] = {}
        # A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently of context.
        text_ids, *word_ids = self._ask([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ) and text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, with the end id appended."""
        encoded = (
            self._word_by_word(texts)
            if self._by_word
            else (self._ask([text])[0] for text in texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words_by_text = pc.ascii_split_whitespace(texts)
        words = words_by_text.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, distinct_words))
        for miss_indices in batched(
            (i for i, cached in enumerate(ids) if cached is None), _WORD_BATCH_SIZE
        ):
            uncached_words = distinct_words[np.array(miss_indices)].tolist()
            for i, word, encoded in zip(
                miss_indices, uncached_words, self._ask(uncached_words)
            ):
                ids[i] = encoded
                if (
                    len(self._known) < MAX_CACHED_WORDS
                    and len(word) <= MAX_CACHED_WORD_CHARS
                ):
                    self._known[word] = encoded
        ids_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, pa.array(ids, pa.binary()).take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _ask(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.id_type, encoding.ids).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, end_id: int) -> WordTokenizer:
    """Return the per-process tokenizer, whose word cache is reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark allocates one core per task.
    return WordTokenizer(definition, end_id)
