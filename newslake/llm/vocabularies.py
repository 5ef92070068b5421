"""A common interface to different tokenizer types: batch encoding and the bytes of each token id."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from newslake.llm.byte_bpe import BatchTokenizer, token_to_bytes
from newslake.llm.pieces import SPACE_MARKER
from newslake.llm.ragged import Ragged


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a byte-level ``tokenizers`` JSON file or a SentencePiece model, serializable for executors."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a local tokenizer file, inferring its format from the extension."""
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")


@dataclass(frozen=True)
class Vocabulary:
    """A batch encoder and the surface form of each token, as bytes.

    ``encode`` expects texts that are empty or start with a space. Special tokens are neither added nor recognized.
    """

    encode: Callable[[Ragged], Ragged]
    surfaces: Ragged

    def spells(self, ids: Ragged, texts: Ragged) -> np.ndarray:
        """Return, for each text, whether its token ids decode to exactly the original bytes."""
        decoded = self.surfaces.take(ids.values).joined(ids.offsets)
        return np.asarray(pc.equal(decoded.to_binary(), texts.to_binary()))

    def ends(self, ids: Ragged) -> np.ndarray:
        """Return the end byte offset of each token, cumulative across rows."""
        return np.cumsum(self.surfaces.lengths[ids.values])


def _load_byte_level_vocabulary(content: bytes) -> Vocabulary:
    spec = json.loads(content) | {"added_tokens": []}
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    surfaces = [
        token_to_bytes(id_to_token.get(token_id, ""))
        for token_id in range(max(id_to_token) + 1)
    ]
    return Vocabulary(
        BatchTokenizer(json.dumps(spec)).encode, Ragged.of_binary(pa.array(surfaces))
    )


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    surfaces = [id_to_bytes(token_id) for token_id in range(model.get_piece_size())]
    splits_on_spaces = not any(b" " in surface.lstrip(b" ") for surface in surfaces)

    def encode(texts: Ragged) -> Ragged:
        """Encode each distinct word once. Its leading space is stripped because the model adds it back."""
        is_space = texts.values == ord(" ")
        is_single_space = np.zeros(len(texts.values), bool)
        is_single_space[1:-1] = is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]
        words, bounds = texts.cut(is_single_space & splits_on_spaces)
        distinct, codes = words.distinct()
        ids = model.encode(
            [word[1:] for word in distinct.to_strings().to_pylist()], num_threads=1
        )
        ids_per_word = Ragged.of_lengths(
            np.fromiter(chain.from_iterable(ids), "<u4"), list(map(len, ids))
        )
        return ids_per_word.take(codes).joined(bounds)

    return Vocabulary(encode, Ragged.of_binary(pa.array(surfaces)))


@lru_cache(maxsize=2)
def load_vocabulary(file: TokenizerFile) -> Vocabulary:
    """Load the file's vocabulary. The result is cached on each worker and reused across tasks."""
    return (
        _load_byte_level_vocabulary(file.content)
        if file.is_json
        else _load_sentencepiece_vocabulary(file.content)
    )
