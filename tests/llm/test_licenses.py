import re

from basketflow.llm import licenses


def test_templates():
    template = licenses.Template("made by [the] <2> people of earth")
    accepts = {"made by people of earth": 5, "made by the good people of earth": 7, "made by two very good people of earth": 0,
               "made by the two good people of earth now": 8, "made by people of mars": 0, "made by": 0}
    assert {text: template.match(text.encode().split()) for text in accepts} == accepts


def test_every_template_accepts_its_own_wording():
    for (label, markup), (_, template) in zip(licenses.TEMPLATES, licenses.AUTOMATA, strict=True):
        words = markup.replace("[", " ").replace("]", " ").replace("<2>", "a").replace("<8>", "2024 someone").encode().split()
        assert template.match(words) == len(words), label


def test_later_wording_counts():
    # Made-up notices: each license in full, with a restriction put in, and its opening alone.
    for label, opening in (("mit", "permission is"), ("isc", "permission to"), ("bsd", "redistribution")):
        markup = next(m for _, m in licenses.TEMPLATES if m.startswith(opening))
        whole = re.sub(r"\[[^]]*\]", "", markup).replace("<2>", "its").replace("<8>", "the authors")
        assert licenses.scan(whole.encode())[5:] == (label, 1.0)
        for other in (whole.replace("in no event", "it shall be used for good not evil in no event"), whole[:400]):
            assert licenses.scan(other.encode())[5:] == ("", 0.0), other


def test_places_and_labels():
    text = "Under the MIT license, under the M.I.T. license. CC-BY-NC! Released under the MIT License; Apache License, Version 2.0"
    assert licenses.scan(text.encode()) == (23, 4, 0, 18, "apache-2,cc-by-nc,mit", "apache-2,cc-by-nc,mit", 1.0)
    assert licenses.scan(b"This work is licensed under the GNU General Public License, version 3.")[5] == "gpl-3"


def test_odd_rows(odd_docs, no_docs):
    found = licenses.scan_licenses(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.where("labels IS NULL").count() == 0 and found.where("n_base = 0 AND first_word IS NOT NULL").count() == 0
    assert licenses.scan_licenses(no_docs).count() == 0
