"""Fast batch encoding with a tokenizer loaded from a ``tokenizers`` JSON file."""

import json
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketrank.llm.chunk_cache import SPLIT_PATTERN, ChunkCache

# For plain byte-level BPE, tiktoken produces the same ids several times faster. It is used for
# short chunks whose characters are classified identically in every Unicode version.
_SHORT, _SETTLED_CHARACTERS = 256, "\u0500"
_BPE_VARIANT_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, with its merge ``ranks`` if it is plain byte-level BPE."""

    definition: bytes
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        definition = Path(path).read_bytes()
        return cls(definition, _extract_merge_ranks(json.loads(definition)))

    def encoder(self) -> ChunkCache:
        """Build a non-truncating encoder that adds no special tokens and encodes them as text."""
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        fast_encoder = self.ranks and tiktoken.Encoding(
            "plain",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode_batch(texts: list[str]) -> list[list[int]]:
            return [
                (
                    fast_encoder.encode_ordinary(text)
                    if fast_encoder
                    and len(text) < _SHORT
                    and max(text) < _SETTLED_CHARACTERS
                    else tokenizer.encode(text, add_special_tokens=False).ids
                )
                for text in texts
            ]

        return ChunkCache(encode_batch, may_cut=bool(fast_encoder))


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if ids are merge ranks and pre-tokenization is standard, else None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = {
        token["content"]: token["special"] for token in definition["added_tokens"]
    }
    if not (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(map(model.get, _BPE_VARIANT_OPTIONS))
        and all(added_tokens.values())
    ):
        return None
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    merged_ids = [vocab.get("".join(pair).replace(" ", "")) for pair in model["merges"]]
    if merged_ids != sorted(
        token_id for token, token_id in vocab.items() if len(token) > 1
    ):
        return None

    # Printable bytes represent themselves; the others map to code points starting at 256.
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    to_byte = dict(enumerate(unprintable, 256))
    return {
        token.translate(to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
