"""Document scans in other formats feed the same cleaning plans."""

import json
import os

from basketflow.operators import cleaning
from basketflow.sources.documents import scan_documents


def test_json_documents_with_nested_details(spark, tmp_path):
    # Invented event documents as a document store would export them: details is a nested object.
    docs = [
        {"_id": "e1", "user_id": "u1", "short_term": "s1", "long_term": "v1", "access_day": "2024-03-05",
         "action": "view", "ip": "203.0.113.5", "last_updated": "2024-03-05T10:00:00",
         "details": {"product_id": "p1", "main": "skin", "original_price": "$2,500", "special_price": "$20.00",
                     "quantity": 1, "attrs": {"size": "50ml"}}},
        {"_id": "e2", "user_id": "u2", "short_term": "s2", "long_term": "v2", "access_day": "2024-03-05",
         "action": "view", "ip": "127.0.0.1", "last_updated": "2024-03-05T11:00:00", "details": {}},
        {"_id": "e3", "user_id": "u3", "short_term": "s3", "long_term": "v3", "access_day": "2024-03-06",
         "action": "search", "last_updated": "2024-03-06T11:00:00", "details": {"keyword": "serum"}},
    ]
    folder = tmp_path / "transaction_docs"
    os.makedirs(folder)
    with open(folder / "part-0.json", "w") as f:
        for d in docs:
            f.write(json.dumps(d) + "\n")
    raw = scan_documents(spark, str(tmp_path), "transaction", fmt="json")
    assert raw.count() == 3 and raw.where("device is null").count() == 3
    rows = {r["user_id"]: r for r in cleaning.clean_transactions(raw).collect()}
    assert set(rows) == {"u1", "u3"}
    assert rows["u1"]["main"] == "skin" and rows["u1"]["original_price"] == 25.0
    assert rows["u1"]["quantity"] == 1 and rows["u3"]["product_id"] is None
