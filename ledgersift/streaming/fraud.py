"""Streaming fraud scoring with a model that is retrained as labels arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.models.features import (
    ACCOUNT_FEATURES,
    HABIT_KEY,
    HABITS,
    build_incremental_features,
)
from ledgersift.models.fraud import FraudModel
from ledgersift.operators.sieve import split_by_bloom_filter
from ledgersift.sources.store import Batch, Table
from ledgersift.sources.tables import SCHEMAS
from ledgersift.streaming.job import StreamJob
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.detector import ACCOUNT_KEY
from ledgersift.transactions.evaluation import labelled
from ledgersift.workspace import materialize

# Fall back to the z-score rule until both classes have labels: the score is 0.5 at three standard deviations.
INITIAL_MODEL = FraudModel(0.0, {"deviations": (1.5, 3.0)})

_MODELS = "models"
_TRANSACTION_KEY = ("transaction_id",)


def combine_feeds(raw_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union transactions and reviews, batch or streaming, and add each row's `arrived_on` date."""
    combined_df = raw_df.unionByName(reviews, allowMissingColumns=True)
    return combined_df.withColumn(
        "arrived_on", F.coalesce("load_date", F.col("reviewed_at").cast("date"))
    )


class RefreshingFraudScores(StreamJob):
    """Scores transactions from `combine_feeds` on arrival and retrains after each batch that contains reviews.

    Features use the account's history up to and including the current row, so they are independent of
    batch boundaries. Each batch is scored before its reviews are used for training. The new model is
    published in the same commit as the scores, so the two stay consistent after a restart. Batches
    must arrive in `load_date` and `row_id` order.
    """

    output = Table(
        "scores",
        f"{ACCOUNT_FEATURES}, fraud_score double, model_version int",
        sorted_by=_TRANSACTION_KEY,
        sorts_each_file=True,
    )
    habits = Table("habits", HABITS, key=HABIT_KEY, sorted_by=HABIT_KEY)
    reviews = Table("reviews", SCHEMAS["txn_reviews"], sorted_by=_TRANSACTION_KEY)
    examples = Table(
        "examples", f"{ACCOUNT_FEATURES}, is_fraud boolean", key=_TRANSACTION_KEY
    )

    def current_model(self) -> tuple[int, FraudModel]:
        """Return the version and model that will score the next batch. Version 0 is `INITIAL_MODEL`."""
        model_dirs = self.store.live_folders(_MODELS)
        return len(model_dirs), (
            FraudModel.load(self.store.spark, model_dirs[-1])
            if model_dirs
            else INITIAL_MODEL
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_review = F.col("reviewed_at").isNotNull()
        transactions = batch_df.where(~is_review)
        reviews = batch_df.where(is_review)
        previous_state = self.store.read_versions_around(
            self.habits, transactions, ACCOUNT_KEY
        )
        features, updated_state = build_incremental_features(
            with_valid_amounts(transactions), previous_state
        )
        batch.upsert(self.habits, updated_state)
        version, model = self.current_model()
        scored_df = model.score(features).withColumn("model_version", F.lit(version))
        batch.append(self.output, scored_df)
        batch.append(self.reviews, reviews)

        # Train on the point-in-time features used for scoring to avoid training-serving skew.
        changed_examples = self._examples_among(
            batch_df.select("transaction_id").dropna(), scored_df, reviews
        )
        batch.upsert(self.examples, changed_examples)
        if reviews.isEmpty():
            return
        unchanged_examples = self.store.read(self.examples).join(
            changed_examples, "transaction_id", "left_anti"
        )
        retrained_model = FraudModel.train(
            unchanged_examples.unionByName(changed_examples)
        )
        if retrained_model.terms:
            retrained_model.save(self.store.spark, batch.folder(_MODELS))

    def _examples_among(
        self, transaction_ids: DataFrame, scored_df: DataFrame, reviews: DataFrame
    ) -> DataFrame:
        """Return labelled examples for `transaction_ids`. Scores are looked up only for the few with a review."""
        candidate_reviews = self._so_far(self.reviews, transaction_ids, reviews)
        candidate_ids, _ = split_by_bloom_filter(
            transaction_ids, candidate_reviews, _TRANSACTION_KEY
        )
        matched_reviews = materialize(
            candidate_reviews.join(
                candidate_ids.distinct(), "transaction_id", "left_semi"
            )
        )
        candidate_scores, _ = split_by_bloom_filter(
            self._so_far(self.output, matched_reviews, scored_df),
            matched_reviews,
            _TRANSACTION_KEY,
        )
        return materialize(
            labelled(candidate_scores, matched_reviews).select(*self.examples.columns),
            compact=True,
        )

    def _so_far(self, table: Table, keys_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return self.store.read_around(table, keys_df, _TRANSACTION_KEY).unionByName(
            new_df.select(*table.columns)
        )
