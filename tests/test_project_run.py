"""The project run: all outputs together, and nothing of a run that stopped midway."""

import json
import os
from datetime import datetime, timezone

import pytest
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.search import search_alerts
from tacticlens.operators.watchlist import report_tag_techniques
from tacticlens.plans import project_run
from tacticlens.sources.published import read_published_layers

RUN_TS = datetime(2026, 8, 20, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_stopped_run_shows_nothing_and_a_repeated_one_replaces(spark, folder, scratch, monkeypatch):
    stopped = "made up: the run stops here"

    def stop(*_):
        raise RuntimeError(stopped)

    with monkeypatch.context() as patch:
        patch.setattr(project_run, "publish", stop)
        with pytest.raises(RuntimeError, match=stopped):
            project_run.project_layer_run(spark, folder, "p", RUN_TS, 1, out=scratch)
    assert read_published_layers(spark, scratch).isEmpty()
    project_run.project_layer_run(spark, folder, "p", RUN_TS, 1, out=scratch)
    again = project_run.project_layer_run(spark, folder, "p", RUN_TS, 1, {"basic": "Second"}, out=scratch)
    assert again.count() == 6 and json.loads(again.where("layer = 'basic'").first().value)["name"] == "Second"
    with pytest.raises(ValueError):
        project_run.project_layer_run(spark, folder, "")
