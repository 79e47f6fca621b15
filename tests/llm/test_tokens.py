import os

from sluice.llm.tokens import token_counter

# Made-up texts with what splits oddly: special strings, rare blanks, new letters, broken contractions.
ODD = [None, "", " ", "\n\n a  b\t\tc ", "it's we'LL 's's", "x<|endoftext|>y", "\x85a\x1cb c​d　e", "漢字かな 가나 ไทย", "𞤀𞤁 ⅷ ²3 ٣", "a" * 50_000, "͸\U0001e4d0 ok"]


def test_counts_equal_the_library(spark, sf001):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text").union(spark.createDataFrame([(x,) for x in ODD], "text string"))
    rows = docs.select("text", token_counter(docs, "text", file).alias("n")).collect()
    expected = Tokenizer.from_file(file).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    assert [r.n for r in rows] == [len(x.ids) for x in expected]
    empty = docs.where("false")
    assert empty.select(token_counter(empty, "text", file)).count() == 0


def test_classes_of_settled_characters_equal_the_library():
    import regex
    from tokenizers.pre_tokenizers import ByteLevel

    from sluice.llm.tokens import _SETTLED, PRE_TOKEN

    split = ByteLevel(add_prefix_space=False)
    for c in filter(_SETTLED.fullmatch, map(chr, range(0x10000))):
        text = f"a{c}1{c} {c}!{c}"
        parts = [text[i:j] for _, (i, j) in split.pre_tokenize_str(text)]
        assert regex.findall(PRE_TOKEN, text) == parts, repr(c)
