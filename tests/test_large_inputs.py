"""Inputs as they come at scale: large vocabularies, and tables stored as folders of files."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardtide.operators.features import type_dummies
from cardtide.sources.tables import Tables
from cardtide.streaming import jobs


def test_type_dummies_take_any_number_of_modifiers(spark, sf0001):
    cards = Tables(spark, sf0001).cards.dropDuplicates(["id"]).limit(30).cache()
    words = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(49)), lambda i: F.concat(F.lit("Word"), F.col("n") * 50 + i)), " ")
    n = F.row_number().over(Window.orderBy("id")) - 1
    many = cards.withColumn("n", n).withColumn("type_line", F.concat(words, F.lit(" Creature"))).drop("n")
    flags = type_dummies(many).where("kind = 'modifier'")
    assert flags.select("word").distinct().count() == 1500
    assert flags.agg(F.sum("flag")).first()[0] == 1500


def test_streams_read_tables_of_several_files(spark, sf0001):
    ticks = Tables(spark, sf0001).price_ticks.limit(3000).cache()
    folder = tempfile.mkdtemp(prefix="cardtide-folder-")
    ticks.repartition(3).write.parquet(f"{folder}/price_ticks.parquet")
    single = tempfile.mkdtemp(prefix="cardtide-file-")
    os.makedirs(f"{single}/parts")
    ticks.coalesce(1).write.mode("overwrite").parquet(f"{single}/parts")
    part = next(f for f in os.listdir(f"{single}/parts") if f.endswith(".parquet"))
    shutil.copy(f"{single}/parts/{part}", f"{single}/price_ticks.parquet")
    a, b = (jobs.streaming_latest_prices(spark, d).collect() for d in (folder, single))
    assert len(a) > 0 and sorted(map(tuple, a)) == sorted(map(tuple, b))
