"""Small hand-built inputs with known answers: nulls, empty text, double spaces, repeats, cross-listing."""

from __future__ import annotations

import datetime

from corpuslens.sources.tables import STORED_SCHEMA

D = datetime.date

# Seven stored rows, made up for the tests. The title of p2 has two spaces before "matter"; p5 is
# listed in two cs slices; p3 has an empty abstract and no authors; p4 has a
# null abstract and null authors.
EDGE_ROWS = [
    ("Observation of the Higgs boson", "A good Higgs boson signal. The Higgs boson decays.", D(2012, 7, 31), "p1",
     ["A", "B", "C"], "hep-ex", ["hep-ex"], "hep-ex"),
    ("Search for dark  matter", "No dark\nmatter is found", D(2012, 7, 1), "p2", ["A"], "hep-ex", ["hep-ex"],
     "hep-ex"),
    ("Decays", "", D(2012, 9, 15), "p3", [], "hep-ex", ["hep-ex"], "hep-ex"),
    ("State-of-the-art B decay searches at 13 TeV", None, D(2013, 1, 10), "p4", None, "hep-ex", ["hep-ex"],
     "hep-ex"),
    ("Machine learning for machine learning", "Learning of the machine is not good", D(2013, 1, 20), "p5",
     ["D", "E"], "cs.AI", ["cs.AI", "cs.LG"], "cs.AI"),
    ("Machine learning for machine learning", "Learning of the machine is not good", D(2013, 1, 20), "p5",
     ["D", "E"], "cs.AI", ["cs.AI", "cs.LG"], "cs.LG"),
    ("Deep learning", "Very good results", D(2013, 1, 5), "p6", ["D"], "cs.LG", ["cs.LG"], "cs.LG"),
]

# A stop list with the words the fixture needs.
STOP_WORDS = ["a", "an", "the", "of", "for", "at", "is", "not", "no", "and", "in", "to", "very"]

# Sentiment rows: two plain words and one modifier.
SENTIMENT = [("good", 0.7, 1.0, False), ("bad", -0.7, 1.0, False), ("very", 0.2, 1.3, True)]


def edge_papers(spark):
    return spark.createDataFrame(EDGE_ROWS, STORED_SCHEMA)
