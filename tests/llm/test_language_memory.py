"""What language identification leaves behind in a worker; the texts are made up for this test."""

import gc
import pickle
import weakref

from staylens.llm import language_id


def test_automata_go_with_their_texts():
    languages = language_id._Languages(("the cat sat on the mat", "le chat est sur le tapis"))
    _, tables, begin = languages.automata
    assert languages.automata[1] is tables and tables.itemsize == 4 and len(begin) == 2
    assert len(pickle.dumps(language_id._Languages(languages.texts))) < 1000
    left = weakref.ref(tables)
    del languages, tables
    gc.collect()
    assert left() is None
