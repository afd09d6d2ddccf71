"""The language network: gradients against finite differences, and accuracy on texts it has not seen."""

import random

import numpy as np

from staysight.llm import languages


def test_gradients_match_finite_differences():
    network = languages.LanguageNetwork(["a", "b", "c"], units=3)
    rng = np.random.default_rng(1)
    parts = [*(layer.weights for layer in network.layers), network.top]
    for part in parts:
        for name in part:
            part[name] = rng.normal(0, 0.5, part[name].shape)
    steps, answers = rng.integers(0, 4, (5, 6)), rng.integers(0, 3, 6)
    _, grads = network.loss_and_gradients(steps, answers)
    for part, grad in zip(parts, grads):
        for name, values in part.items():
            spot = (1,) * values.ndim
            before = values[spot]
            losses = []
            for change in (1e-3, -1e-3):
                values[spot] = before + change
                losses.append(network.loss_and_gradients(steps, answers)[0])
            values[spot] = before
            assert abs((losses[0] - losses[1]) / 2e-3 - grad[name][spot]) < 1e-3


def test_accuracy_on_new_texts(spark):
    parts = {"en": "the ing tion and er of th wh".split(), "fr": "eau aux é oui le que è tre".split()}
    random.seed(0)

    def text(lang):  # made up from typical syllables
        return " ".join("".join(random.choices(parts[lang], k=random.randint(1, 3))) for _ in range(20))

    rows = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["en", "fr"] * 100)],
                                 "id long, text string, lang string")
    network = languages.fit(rows.where("id < 120"), "id", "text", "lang")
    found = rows.where("id >= 120").select("lang", languages.identify(rows["text"], network).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_rare_languages_and_ends_of_long_words_are_learned(spark):
    # Made up for the test: one language has most rows, two write without spaces and begin alike.
    often = [(i, " ".join(f"the{chr(97 + k)}" for k in range(20)), "often") for i in range(60)]
    long = [(100 + i, "m" * languages.SPAN + end * 40, lang) for i in range(3) for lang, end in (("x", "xy"), ("z", "zw"))]
    rows = spark.createDataFrame(often + long, "id long, text string, lang string")
    network = languages.fit(rows, "id", "text", "lang", vocabulary=20)
    assert network.languages == ["often", "x", "z"]
    found = rows.select("lang", languages.identify(rows["text"], network).alias("found")).collect()
    assert all(r.lang == r.found.lang for r in found)
