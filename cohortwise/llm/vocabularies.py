"""Common tokenizer interface: split texts into chunks at token boundaries, then encode the chunks."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cohortwise.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    get_text_buffers,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"

_CHUNK_SEPARATOR = " ^ "

# Used to detect how a tokenizer handles whitespace and characters affected by Unicode normalisation.
_PROBE_TEXT = " One  two,\tthree\nfour \r\n\x0b\x0cﬁve é 6 "


def get_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class PieceVocabulary:
    """Wrapper for a SentencePiece model. Each chunk is a word with its leading spaces.

    Texts are not split if the model normalises text or has pieces that span word boundaries.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.id_type = np.min_scalar_type(self.processor.vocab_size())
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        self.splits_at_spaces = (
            self.processor.normalize(_PROBE_TEXT)
            == _SPACE_MARKER + _PROBE_TEXT.replace(" ", _SPACE_MARKER)
            and _SPACE_MARKER in pieces
            and not any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
            )
        )

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into chunks, prepending the model's dummy prefix space to the first chunk."""
        if not self.splits_at_spaces:
            return build_list_array(texts, np.arange(len(texts) + 1))
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(
                prefix, pc.replace_substring(texts, _SPACE_MARKER, " "), ""
            )
        )
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:] &= data != ord(" ")
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return build_list_array(chunks, np.searchsorted(chunk_offsets, offsets))

    def segment(self, chunks: list[str]) -> pa.ListArray:
        """Return the token ids of each chunk."""
        if not self.splits_at_spaces:
            return _ids_to_list_array(
                self.processor.encode(chunks, num_threads=1), self.id_type
            )
        space_ids = [self.processor.piece_to_id(_SPACE_MARKER)]
        encoded = self.processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return _ids_to_list_array([ids or space_ids for ids in encoded], self.id_type)


class WordVocabulary:
    """Wrapper for a ``tokenizers`` model. Chunks are words if the model discards whitespace, otherwise whole texts."""

    def __init__(self, model: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.min_scalar_type(self.tokenizer.get_vocab_size())
        text_ids, *ids_per_word = self._encode(
            [_PROBE_TEXT, *(word.decode() for word in _PROBE_TEXT.encode().split())]
        )
        added_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.splits_at_spaces = text_ids == list(chain(*ids_per_word)) and all(
            token.split() == [token] for token in added_tokens
        )
        [self._between] = self._encode([_CHUNK_SEPARATOR])

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into chunks."""
        if not self.splits_at_spaces:
            return build_list_array(texts, np.arange(len(texts) + 1))
        return pc.ascii_split_whitespace(texts)

    def segment(self, chunks: list[str]) -> pa.ListArray:
        """Return the token ids of each chunk.

        One long text encodes much faster than many words, so the words are joined with a rare separator and the output
        is split on its token id. If that id also occurs inside a word, fall back to encoding the words individually.
        """
        if self.splits_at_spaces and len(self._between) == 1:
            ids = np.array(
                self._encode([_CHUNK_SEPARATOR.join(chunks) + _CHUNK_SEPARATOR])[0],
                self.id_type,
            )
            separator_indices = np.flatnonzero(ids == self._between[0])
            if len(separator_indices) == len(chunks):
                return build_list_array(
                    np.delete(ids, separator_indices),
                    np.append(0, separator_indices - np.arange(len(chunks))),
                )
        return _ids_to_list_array(self._encode(chunks), self.id_type)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


Vocabulary = PieceVocabulary | WordVocabulary


def _ids_to_list_array(id_lists: list[list[int]], id_type: np.dtype) -> pa.ListArray:
    return build_list_array(
        np.fromiter(chain.from_iterable(id_lists), id_type),
        lengths_to_offsets(list(map(len, id_lists))),
    )
