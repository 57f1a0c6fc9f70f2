"""Surrogates for personal data on made-up people, numbers and addresses."""

import re

from folio.llm import private_data

#: Text parts that must stay, and between them private data that must go. All made up.
PARTS = [
    ["Yesterday ", "Robert Smith", " called ", "555-123-4567", " twice."],
    ["Ring ", "+33 1 23 45 67 89", " or ", "+49 30 123456", "; card ", "378282246310005", "."],
    ["Host ", "2001:db8:85a3::8a2e:370:7334", " at 12:30:45 uses std::vector."],
    ["Here ", "Anna Keller-Braun", " spoke. Later ", "Keller", " left, and Kellerei stayed."],
    ["Ask Dr. ", "Ingrid Holm", ", Mrs ", "O'Brien", " or Herr Professor ", "Vogt", "."],
    ["My name is ", "Kwame Mensah", ". New York is far."],
    ["Меня зовут ", "Иван Петров", ". Пришла ", "Мария Петрова", "."],
    ["", "Juan", " de la ", "Cruz", " wrote to ", "j.cruz@site.org", ""],
    ["Nothing Private Here, version 3.14.15 of 2024-01-02."],
]


def _replaced(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in private_data.replace_private_data(table, "k").collect()}


def test_private_parts_go_and_all_else_stays(spark):
    found = _replaced(spark, ["".join(parts) for parts in PARTS])
    surrogates = {}
    for i, parts in enumerate(PARTS):
        kept = "(.+?)".join(map(re.escape, parts[::2]))
        match = re.fullmatch(kept, found[i].text)
        assert match, (found[i].text, parts)
        assert found[i].n_replaced == len(parts) // 2
        for original, surrogate in zip(parts[1::2], match.groups()):
            assert not set(re.findall(r"\w{4,}", original)) & set(re.findall(r"\w{4,}", surrogate))
            if not re.search("[@:]|[^\\W\\d]", original):
                assert re.sub(r"\d", "0", original) == re.sub(r"\d", "0", surrogate)
            surrogates[original] = surrogate
    assert surrogates["Keller"] == re.split("[ -]", surrogates["Anna Keller-Braun"])[1]
    assert surrogates["Мария Петрова"].endswith("ова") and surrogates["Иван Петров"].endswith("ов")
    assert len(set(surrogates.values())) == len(surrogates)


def test_people_stay_distinct_in_all_documents(spark):
    """Each given name with each surname: as many people come out as went in."""
    given = [name for names in private_data.GIVEN_NAMES.values() for name in names]
    people = [f"{a} {b}" for a in given for b in ("Smith", "Berger", "Smithson")]
    found = _replaced(spark, people + people)
    assert len({r.text for r in found.values()}) == len(people)
    assert all(found[i].text == found[i + len(people)].text and found[i].text not in people for i in range(len(people)))


def test_full_formats_grow(spark):
    """Where a format has no free value left, surrogates get longer."""
    drawn = spark.range(1).select(private_data._surrogate(private_data.F.lit("123-45-6789"), private_data.F.lit("national_id"), "k", 14).alias("s"))
    assert re.fullmatch(r"\d{3}-\d\d-\d{7}", drawn.first().s)


def test_empty_table(spark):
    assert not _replaced(spark, []) and _replaced(spark, [None, ""])[0].text is None
