from kartflow.sources.tables import SCHEMAS, read_export_files


def test_cells_pass_unchanged(spark, tmp_path):
    names = [name for name in SCHEMAS["order_export_lines"].names if name != "source_file"]
    cells = {"line_seq": "1", "order_number": "007", "customer_name": '"Shirt, ""M"""', "phone": "+88017", "city": '""',
             "shipping_address": '"House 1\nRoad\\2"', "item_name": " tee ", "sku": "\\"}
    for export in ("april 1.csv", "7"):
        (tmp_path / f"source_file={export}").mkdir()
        (tmp_path / f"source_file={export}" / "part.csv").write_text(
            ",".join(names) + "\n" + ",".join(cells.get(name, "") for name in names) + "\n")
    rows = {r["source_file"]: r for r in read_export_files(spark, str(tmp_path)).collect()}
    assert set(rows) == {"april 1.csv", "7"}
    row = rows["7"].asDict()
    assert (row["line_seq"], row["order_number"], row["customer_name"], row["phone"]) == (1, "007", 'Shirt, "M"', "+88017")
    assert (row["city"], row["state"], row["shipping_address"]) == ("", None, "House 1\nRoad\\2")
    assert (row["item_name"], row["sku"]) == (" tee ", "\\")
