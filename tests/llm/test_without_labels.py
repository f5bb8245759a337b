"""Operations that learn, where there is nothing to learn from."""

from __future__ import annotations

import pandas as pd

from pitwall.llm import language


def test_languages_without_labelled_texts(spark):
    model = language.fit_languages(pd.DataFrame({"text": [], "label": []}))
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.lang_pred) for r in language.predict_languages(docs, model).collect()} == {(1, "und"), (2, "und")}
    assert language.predict_languages(docs.limit(0), model).count() == 0
