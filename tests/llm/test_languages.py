"""Languages learned from repetitive texts; both languages are made up."""

import random

from indicata.llm import language_id


def made_up_text(rng, letters, words):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words))


def predicted(spark, examples, texts):
    model = language_id.learn(spark.createDataFrame(examples, "text string, lang string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.lang_pred for r in language_id.predict(rows, model, ["doc_id"]).collect()}


def test_a_common_opening_does_not_stand_for_the_language(spark):
    rng = random.Random(1)
    opening = made_up_text(rng, "abcdefghij", 40)
    examples = [(made_up_text(rng, "abcdefghij", 30), "aa") for _ in range(50)]
    examples += [(f"{opening} {made_up_text(rng, 'klmnopqrst', 200)}", "zz") for _ in range(300)]
    assert predicted(spark, examples, [made_up_text(rng, "klmnopqrst", 30) for _ in range(10)]) == {"zz"}


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    rng = random.Random(2)
    texts = [made_up_text(rng, "abcdefghij", 20)[:140] for _ in range(20)]
    examples = [(made_up_text(rng, "abcdefghij", 30), "aa") for _ in range(200)]
    examples += [(text, "zz") for text in texts for _ in range(201)]
    assert predicted(spark, examples, texts) == {"zz"}


def test_a_text_with_few_letters_is_learned(spark):
    examples = [("0 " * 2000 + "klmno pqrst", "zz"), ("abcde fghij", "aa"), (None, "bb"), ("12", "cc"), ("abc", None)]
    assert predicted(spark, examples, ["klmno pqrst"]) == {"zz"}
