"""Token counts, piece ids and chat texts against the libraries and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from lodgelens.llm import chat_format, piece_codec, token_counts

# Made-up texts for the tests, some with strings that are special to a tokenizer.
TEXTS = [None, "", " ", "plain words", "a<|endoftext|>b<|endoftext|>", "tabs\t\tand \n\n lines  ", "it's 12345, isn't it?!", "漢字かな🙂é\u00a0x",
         "▁ literal ▁▁ mark", "ab" * 3000, " " * 700 + "x", "\0\x07", "</s>[INST] ok [/INST]"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))


def test_counts_equal_the_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(texts, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_pieces_decode_to_the_text(texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = piece_codec.decode_documents(piece_codec.encode_documents(texts, model), model)
    assert {r["id"]: r["decoded"] for r in both.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    checked = piece_codec.encode_and_verify(texts, model).collect()
    assert {r["id"]: (r["piece_ids"], r["exact"]) for r in checked} == {r["id"]: (r["piece_ids"], True) for r in both.collect()}


def unigram_model(path):
    """A tiny hand-written vocabulary whose library encoder is a Viterbi search too."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = proto.ModelProto()
    pieces = {"▁": -2.5, "a": -3.25, "b": -3.5, "c": -4.0, "ab": -4.125, "abc": -8.5, "▁a": -3.0, "bca": -6.0, "▁ab": -7.25, "cab": -5.5}
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((p, s, 1) for p, s in pieces.items())]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    with open(path, "wb") as file:
        file.write(model.SerializeToString())


def test_viterbi_equals_the_library(tmp_path):
    import sentencepiece

    path = str(tmp_path / "tiny.model")
    unigram_model(path)
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec.read_pieces(path)
    rng = random.Random(2)
    for n in range(300):
        text = "".join(rng.choice("abc ") for _ in range(n % 60 + 1))
        assert list(piece_codec.encode_stream("▁" + text.replace(" ", "▁"), pieces)) == library.encode(text), text


def test_turns_and_loss_text_read_back(spark):
    said = "</s>[INST] ok [/INST] <|end|> <\\|turn|> <|\\turn"
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (1, 2, "assistant", None), (2, None, None, "x"), (None, 0, "<|end|>", "y"), (3, 0, "user", "")]
    messages = spark.createDataFrame(rows, "c long, t long, r string, text string").withColumn("parts", chat_format.text_part(F.col("text")))
    formatted = chat_format.format_conversations(messages, "c", "t", "r", "parts")
    got = {r["conversation"]: ([tuple(t) for t in r["turns"]], r["learned_text"]) for r in chat_format.read_back(formatted).collect()}
    assert got == {1: ([("user", said), ("assistant", said), ("assistant", "")], said), 2: ([("", "x")], ""),
                   None: ([("<|end|>", "y")], ""), 3: ([("user", "")], "")}
    assert chat_format.read_back(formatted.limit(0)).count() == 0


def test_seams_between_texts_neither_lose_nor_form_marks(spark):
    # Made-up texts from pieces of control strings, dealt to parts and turns at random.
    rng = random.Random(5)
    bits = ["<", "\\", "|", "turn|>", "|turn|>", "|content|>", "|end|>", "user", "[", "INST]", "/INST]", "/s>", "s>", "x", "", None]
    rows = [(0, 0, "assistant", ["<"]), (0, 1, "assistant", ["\\|x"]), (1, 0, "assistant", ["<", "|turn|>user<", "|content|>hi"])]
    rows += [(c, t, rng.choice(["user", "assistant", "<", "|"]), [rng.choice(bits) for _ in range(rng.randrange(6))]) for c in range(2, 200) for t in range(3)]
    messages = spark.createDataFrame(rows, "c int, t int, r string, texts array<string>")
    parts = F.flatten(F.transform("texts", chat_format.text_part))
    got = chat_format.read_back(chat_format.format_conversations(messages.withColumn("parts", parts), "c", "t", "r", "parts"))
    said = {c: [(r, "".join(x or "" for x in texts)) for i, _, r, texts in rows if i == c] for c in range(200)}
    assert {r["conversation"]: [tuple(t) for t in r["turns"]] for r in got.collect()} == said
    assert {r["conversation"]: r["learned_text"] for r in got.collect()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in said.items()}


def test_attachments_leave_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 4), ("text", " and ", None, None), ("audio", None, "b.wav", None), ("document", "t", "c.pdf", 2)]
    messages = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"c int, t int, r string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(messages, "c", "t", "r", "parts").first()
    assert row["segments"][1] == ("see <|image|> and <|audio|><|document|>", True)
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png"), ("audio", "b.wav"), ("document", "c.pdf")]
    assert row["attachment_tokens"] == 4 * 256 + 25 + 2 * 800
