"""Benchmark items that have no template window: short ones, and those of little but numbers and names."""

from logscope.llm.decontamination import find_benchmark_leaks

ITEMS = {
    1: "Who wrote the play Hamlet?",
    2: "What is 12 + 7 - 3 + 25 - 6 + 31 - 8?",
    3: "Define entropy.",
    4: "?!",
    5: "",
}


def leaks(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    items = spark.createDataFrame(list(ITEMS.items()), "item_id int, text string")
    return {(r.doc_id, r.item_id): r for r in find_benchmark_leaks(docs, items).collect()}


def test_short_items_are_found_word_for_word(spark):
    long_text = "plain words go on and on " * 20_000
    got = leaks(spark, [
        f"Here is a question. {ITEMS[1]} It was Shakespeare.",
        f"{long_text}who wrote the play hamlet",
        f"Sums for today: {ITEMS[2]} Write down the answer.",
        "define Entropy",
        "To define entropy, count states.",               # two words are no sign of a leak within a text
        "Who wrote the play Macbeth? Hamlet is another.",  # not the same words
        "What is 12 + 8 - 3 + 26 - 6 + 30 - 9?",           # another sum
        "", None, "?!",
    ])
    assert set(got) == {(0, 1), (1, 1), (2, 2), (3, 3)}
    assert all(r.coverage == 1 and not r.reparameterised for r in got.values())
