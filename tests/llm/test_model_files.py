from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import corpus
from tests.llm.test_quality import graded_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.language_id import identify_languages
from tillhouse.llm.language_model import score_with_held_out
from tillhouse.llm.quality import grade_from_labels
from tillhouse.llm.tables import LABELS


@pytest.mark.parametrize(
    "job", [identify_languages, score_with_held_out, grade_from_labels]
)
def test_saved_model_reproduces_results_without_training_data(spark, tmp_path, job):
    documents = corpus(spark, [(n, graded_text(n), f"l{n % 3}") for n in range(30)])
    if job is grade_from_labels:
        labels = [(n, int(n % 3 > 0), int(n % 3 == 1)) for n in range(30)]
        job = partial(job, labels=make_df(spark, LABELS.schema, labels))
    trained_results = collect_sorted_rows(
        job(documents, model_folder=f"{tmp_path}/model")
    )
    loaded_results = collect_sorted_rows(
        job(documents.filter(col("doc_id") == 29), model_folder=f"{tmp_path}/model")
    )
    assert loaded_results == [pytest.approx(trained_results[-1])]
