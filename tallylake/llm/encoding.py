"""Batch encoding of texts into token ids using the ``tokenizers`` library."""

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallylake.llm.batches import to_list_array, bounds, split_words, split_text_batches

_SHARED_WORDS_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20
_CALL_BYTES = 1 << 14

# Latin, Greek and Cyrillic lie below this code point. None of their letters composes with another letter.
_PLAIN_CODE_POINTS = 0x500
_PROBE_TEXT = " One  two,\tit's 3\r\n\nUnbelievably four?! Éclair#1 ßo&. "
_UNSUPPORTED_TOKENIZER_MESSAGE = (
    "by_word needs a tokenizer that lower-cases and ignores white space"
)


class Encoder:
    """Encodes each text as token ids followed by ``end_id``, packed into bytes using the narrowest ``id_type``.

    A tokenizer spends most of its time preprocessing repeated words. If it lowercases, ignores whitespace and splits
    letters from punctuation, ``by_word`` produces the same ids several times faster: each distinct word is encoded
    once, and plain letters go directly to the tokenizer's model. Other tokenizers are rejected using a probe text.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "H" if max(end_id, self._tokenizer.get_vocab_size()) < 1 << 16 else "I"
        )
        self._end = self._as_bytes([end_id])
        self._letters = self._prepared_letters() if by_word else {}
        if (
            by_word
            and b"".join(self._spell(pa.array(_PROBE_TEXT.split())).to_pylist())
            != self._whole([_PROBE_TEXT])[0]
        ):
            raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Yield slices of the input batches, each paired with the token ids of its ``text`` column."""
        for batch in split_text_batches(batches, _SHARED_WORDS_BYTES):
            chunks = list(split_text_batches([batch], _SLICE_BYTES))
            texts = [chunk["text"] for chunk in chunks]
            encoded = (
                self._from_words(texts)
                if self._by_word
                else (_encode_deduplicated(self._whole, column) for column in texts)
            )
            for chunk, token_ids in zip(chunks, encoded):
                yield chunk, pc.binary_join_element_wise(token_ids, self._end, b"")

    def _from_words(self, texts: list[pa.Array]) -> Iterator[pa.Array]:
        words, counts = zip(*map(split_words, texts))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded_words = self._spell(words.dictionary)
        start = 0
        for offsets in map(bounds, counts):
            yield pc.binary_join(
                to_list_array(
                    encoded_words.take(words.indices.slice(start, offsets[-1])), offsets
                ),
                b"",
            )
            start += offsets[-1]

    def _spell(self, words: pa.Array) -> pa.Array:
        plain_word_pattern = f"^(?P<letters>[{''.join(map(chr, self._letters))}]+)(?P<marks>[.,;:!?#$%&*]*)$"
        letters, punctuation = pc.extract_regex(words, plain_word_pattern).flatten()
        prefix_ids = _encode_deduplicated(
            self._plain, pc.ascii_lower(letters.fill_null(""))
        )
        return pc.binary_join_element_wise(
            prefix_ids,
            _encode_deduplicated(self._whole, pc.coalesce(punctuation, words)),
            b"",
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [
            self._as_bytes(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _plain(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        return [
            self._as_bytes(
                [token.id for token in tokenize(word.translate(self._letters))]
            )
            for word in words
        ]

    def _prepared_letters(self) -> dict[int, str]:
        """Map letter code points to their preprocessed form, if that form is independent of position in a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)

        def preprocess(word: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            ]

        isolated_forms = {
            char: "".join(preprocess(char))
            for char in map(chr, range(_PLAIN_CODE_POINTS))
            if char.isalpha()
        }
        return {
            ord(char): form
            for char, form in isolated_forms.items()
            if preprocess(f"a{char}a") == [f"a{form}a"]
        }

    def _as_bytes(self, token_ids: list[int]) -> bytes:
        return array(self.id_type.char, token_ids).tobytes()


def _encode_deduplicated(
    encode: Callable[[list[str]], list[bytes]], texts: pa.Array
) -> pa.Array:
    dict_array = texts.dictionary_encode()
    batches = split_text_batches(
        [pa.record_batch({"text": dict_array.dictionary})], _CALL_BYTES
    )
    encoded = [
        pa.array(
            encode(batch["text"].to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        for batch in batches
    ]
    return (
        pa.chunked_array(encoded, pa.binary()).combine_chunks().take(dict_array.indices)
    )
