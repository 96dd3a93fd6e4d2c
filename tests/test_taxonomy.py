from pyspark.sql import functions as F

from kartflow.functions.taxonomy import classify_by_rulebook, classify_category, classify_subcategory


def test_category_rules(spark):
    names = ["Hoodie Black", "Turtleneck Sweater", "Bundle Pack Jeans + Shirt", "Full Sleeve Shirt Blue",
             "Casual Shirt - M", "", None, "Random Gadget XYZ", "Contrast Shirt", "Tank Top Black"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = [r[0] for r in df.select(classify_category(F.col("n"))).collect()]
    # "contrast shirt" contains the T-shirt keyword "t shirt", and that rule comes first
    assert out == ["Sweatshirt", "Turtle-Neck", "Bundles", "FS Shirt", "HS Shirt", "Others", "Others", "Others",
                   "T-Shirt", "T-Shirt"]


def test_category_fuzzy_fallback_is_strictly_above_85(spark):
    # 'wallett' is one edit from 'wallet' (85.7); 'jeens' is one edit from 'jeans' (80.0)
    df = spark.createDataFrame([("Wallett",), ("Jeens",)], "n string")
    out = [r[0] for r in df.select(classify_category(F.col("n"))).collect()]
    assert out == ["Wallet", "Others"]


def test_subcategory_rules(spark):
    rows = [("Slim Fit Jeans", "Jeans"), ("Basic T-Shirt", "T-Shirt"), ("Unknown Item", "Belt"),
            ("Bundle Pack Jeans + Shirt", "Bundles"), ("Bundle Pack", "Bundles"), ("Bundle T-Shirt", "Bundles"),
            ("", "Jeans")]
    df = spark.createDataFrame(rows, "n string, c string")
    out = [r[0] for r in df.select(classify_subcategory(F.col("n"), F.col("c"))).collect()]
    assert out == ["Slim Fit Jeans", "HS T-Shirt", "Belt", "Bundle (Jeans, Shirt)", "Bundle",
                   "Bundle (Shirt, T-Shirt)", "Jeans"]


def test_rulebooks(spark):
    df = spark.createDataFrame([("Slim Fit Jeans",), ("Denim Shirt",), ("Tote",)], "n string")
    sales = [r[0] for r in df.select(classify_by_rulebook(F.col("n"), "sales")).collect()]
    stock = [r[0] for r in df.select(classify_by_rulebook(F.col("n"), "stock")).collect()]
    assert sales == ["Bottoms", "Shirts", "Others"]
    assert stock == ["Heavy Shelf", "Hanging Rail", "Others"]
