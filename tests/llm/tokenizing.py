"""Reference encoders that tokenize full texts directly with the tokenizer libraries."""

import os
from pathlib import Path

import sentencepiece
import tokenizers


def load_reference_encoder(tokenizer_file):
    """Return a function that encodes text as token IDs, treating None as an empty string."""
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    if tokenizer_file.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
