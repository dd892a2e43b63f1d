def test_typed_csv_scan_renames_customer_id(spark, tmp_path):
    from tillroll.sources.tables import read_transactions_csv
    # Made-up export lines for the test.
    p = tmp_path / "export.csv"
    p.write_text('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n'
                 '489434,85048,"MUG, RED",12,2009-12-01 07:45:00,6.95,13085.0,United Kingdom\n')
    r = read_transactions_csv(spark, str(p)).first()
    assert (r.Invoice, r.Description, r.Quantity, r.CustomerID) == ("489434", "MUG, RED", 12, "13085")
