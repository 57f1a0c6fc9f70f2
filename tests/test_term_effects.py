"""How long editions with a term usually are, against a plain computation."""

from folio.plans.learning import FOLDS, term_effects


def test_effects_leave_out_the_own_fold(spark):
    rows = [(f"k{i}", (["a"] if i % 2 else ["a", "b", f"only{i}"], []), None if i % 7 == 0 else float(i), i % FOLDS) for i in range(40)]
    data = spark.createDataFrame(rows, "key string, terms struct<word array<string>, genre array<string>>, size double, fold int")
    found = {r.key: r for r in term_effects(data, ["word", "genre"], caution=2.0).collect()}
    sizes = [size for _, _, size, _ in rows if size is not None]
    mean = sum(sizes) / len(sizes)
    for key, (words, _), _, fold in rows:
        effects = []
        for word in words:
            others = [s for _, (ws, _), s, f in rows if word in ws and s is not None and f != fold]
            effects.append((sum(others) + 2 * mean) / (len(others) + 2))
        assert abs(found[key].word - sum(effects) / len(effects)) < 1e-9 and found[key].genre == mean
    assert term_effects(data.where("false"), ["word"]).count() == 0
