from marketlens.llm.substring_dedup import remove_repeated_passages


def test_keeps_the_first_copy_of_a_passage(documents, prose):
    passage, two_long = prose(500, 6), " ".join(["alpha " * 24 + "end.", "beta " * 30 + "end."])
    rows = [(n, prose(n, 8) + "\n" + passage + "\n" + prose(50 + n, 5)) for n in range(12)]
    rows += [(20, prose(20, 5) + " " + two_long), (21, two_long + " " + prose(21, 5)), (30, prose(30, 9)),
             (40, "Short. Common. Line. " + prose(40, 4)), (41, "Short. Common. Line. " + prose(41, 4))]
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(rows)).collect()}
    text = dict(rows)
    assert found[0]["text"] == text[0]
    for n in range(1, 12):
        assert found[n]["text"] == prose(n, 8) + "\n" + prose(50 + n, 5)
        assert found[n]["removed"] == list(range(8, 14)) and found[n]["n_sentences"] == 19
    assert found[20]["text"] == text[20] and found[21]["text"] == prose(21, 5)
    assert all(found[n]["text"] == text[n] for n in (30, 40, 41))


def test_removes_a_single_sentence_that_is_long_enough(documents, prose):
    enough, short = "Gamma " * 24 + "end.", "Delta " * 23 + "end."
    rows = [(n, f"{prose(n, 4)} {enough} {prose(10 + n, 4)} {short} {prose(20 + n, 4)}") for n in range(2)]
    found = {r["doc_id"]: r["removed"] for r in remove_repeated_passages(documents(rows)).collect()}
    assert found == {0: [], 1: [4]}


def test_odd_rows(odd, nothing):
    rows = {(r["doc_id"], r["text"]) for r in remove_repeated_passages(odd).collect()}
    assert rows == {(r["doc_id"], r["text"]) for r in odd.collect()}
    assert remove_repeated_passages(odd).count() == odd.count()
    assert remove_repeated_passages(nothing).count() == 0
