"""Cube decoding, population joins and page discovery on made-up documents."""

import json
from tessera.plans import documents


def px_doc(doc_id, data, query_values=("2015",)):
    metadata = {"variables": [
        {"code": "Region", "text": "Region", "values": ["0100000000", "0400000000", "1700000000", "9900000000"],
         "valueTexts": ["..Region I", "..Region IV-A", "..MIMAROPA", "..Elsewhere"]},
        {"code": "Year", "text": "Year", "values": ["2015"], "valueTexts": ["2015"]},
    ]}
    query = {"query": [{"code": "Region", "selection": {"filter": "all", "values": ["*"]}},
                       {"code": "Year", "selection": {"filter": "item", "values": list(query_values)}}]}
    response = {"columns": [{"code": "Region", "text": "Region", "type": "d"}, {"code": "Year", "text": "Year", "type": "t"},
                            {"code": "POP", "text": "Population", "type": "c"}],
                "data": [{"key": k, "values": [v]} for k, v in data]}
    return (doc_id, json.dumps(metadata), json.dumps(query), json.dumps(response))


def test_delay_analysis_writes_all_its_parts(spark, small_dir, monkeypatch, tmp_path):
    # Made-up figures stand in for a trained model.
    scored = spark.createDataFrame([(0.75, 0.5, 0.25, "good")], "roc_auc double, balanced_accuracy double, positive_rate double, band string")
    monkeypatch.setattr(documents, "model_metrics", lambda *_: scored)
    monkeypatch.setattr(documents, "new_folder", lambda *_: str(tmp_path / "analysis"))
    got = {r.metric: r.value for r in documents.analyze_delays(spark, small_dir).collect()}
    assert got.keys() == {"ongoing", "delayed", "delay_rate_pct", "median_cost_delayed", "median_cost_not_delayed", "median_cost_ratio"}
    parts = {name: spark.read.parquet(str(tmp_path / "analysis" / name)) for name in ("per_capita", "region_extremes", "delay_rate_by_region", "model_metrics")}
    assert parts["model_metrics"].first().roc_auc == 0.75
    for name in ("per_capita", "region_extremes"):
        assert sorted(parts[name].collect()) == sorted(getattr(documents, name)(spark, small_dir).collect())
