"""Market basket analysis: products that are bought together.

An order of n products generates about n^2/2 pairs, so one huge order would severely skew a naive
self-join. Instead, each product excludes the largest of its large orders from pair generation (the
`aside` column) and is paired only in its remaining, "open" orders. The excluded order's
contribution is recovered by lookup or from its size. Results are exact for orders of any size, and
the largest order overall generates no pairs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, expr, lit, xxhash64

from martwright.operators.skew import HotKeys, lookup_join, with_group_total
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize, materialize_and_clean_up

_ITERATIONS_PER_CHECKPOINT = 5


class Baskets:
    """Co-purchase analysis over the distinct products of each order.

    An order with more than `large` products counts as large. When such an order has to be
    self-joined, the join is split into tiles of about `tile` products per side.
    """

    def __init__(self, sources: Sources, large: int = 32, tile: int = 1024) -> None:
        self._large = large
        self._tile = tile
        lines = (
            sources["order_items"].select("order_id", "product_id").dropna().distinct()
        )
        hot_keys = sources.hot_keys("order_items", "order_id")
        self.lines = materialize(
            with_group_total(lines, "order_id", lit(1), "size", hot_keys)
        )
        self._hot_orders = HotKeys(self.lines, "order_id")
        self._hot_products = HotKeys(self.lines, "product_id")

    @cached_property
    def orders_count(self) -> int:
        """The number of orders with at least one product."""
        return self.lines.select("order_id").distinct().count()

    def product_orders(self) -> DataFrame:
        """Count the `orders` for each `product_id`."""
        return self.lines.groupBy("product_id").agg(count("*").alias("orders"))

    def bought_together(self) -> DataFrame:
        """Return product pairs that share at least two orders, with their lift."""
        pairs = self._recurring_pairs()
        for side in "ab":
            counts = self.product_orders().toDF(f"product_{side}", f"orders_{side}")
            pairs = lookup_join(pairs, counts, f"product_{side}", self._hot_products)
        lift = f"double(shared_orders) * {self.orders_count} / (double(orders_a) * orders_b)"
        return pairs.selectExpr(
            "product_a",
            "product_b",
            "shared_orders",
            "orders_a",
            "orders_b",
            f"{lift} AS lift",
        )

    def copurchase_rank(self, iterations: int = 10, damping: float = 0.85) -> DataFrame:
        """Return each co-purchased product's degree (`neighbours`) and weighted PageRank `score`.

        Scores propagate through orders instead of pairwise edges: each order sums its products'
        contributions, and each product receives that sum minus its own contribution.
        """
        spark = self.lines.sparkSession
        scores = materialize_and_clean_up(
            spark, lambda: self._scores(iterations, damping)
        )
        normalized_score = (col("score") / max(scores.count(), 1)).alias("score")
        return self._neighbours().join(
            scores.select("product_id", normalized_score), "product_id"
        )

    def _scores(self, iterations: int, damping: float) -> DataFrame:
        """Compute each co-purchased product's PageRank `score`, scaled by the number of nodes."""
        edges = self.lines.filter("size > 1")
        weight = F.sum(col("size") - 1).alias("weight")
        scores = edges.groupBy("product_id").agg(lit(1.0).alias("score"), weight)
        score = (1 - damping + damping * F.sum(col("pool") - col("sent"))).alias(
            "score"
        )
        # Summing over a hot order reads the scores twice, which would double the query plan on
        # every iteration without a checkpoint.
        checkpoint_interval = (
            1 if self._hot_orders.loads else _ITERATIONS_PER_CHECKPOINT
        )
        for remaining in reversed(range(iterations)):
            contribs = scores.selectExpr("product_id", "score / weight AS sent")
            edge_contribs = lookup_join(
                edges, contribs, "product_id", self._hot_products, "inner"
            )
            with_totals = with_group_total(
                edge_contribs, "order_id", "sent", "pool", self._hot_orders
            )
            scores = with_totals.groupBy("product_id").agg(score, weight)
            if remaining and remaining % checkpoint_interval == 0:
                scores = materialize(scores)
        return scores

    def _recurring_pairs(self) -> DataFrame:
        """Return (`product_a`, `product_b`) pairs with at least two `shared_orders`.

        The smaller of any two shared orders is open for both products, so no such pair is missed.
        The only shared order the self-join can miss is the smaller of the two excluded orders.
        """
        open_lines = self._marked.filter("is_open")
        pairs = (
            self._pair(open_lines, open_lines, "open_size")
            .filter("product_id < partner")
            .groupBy("product_id", "partner", "aside", "partner_aside")
            .count()
            .filter("count > 1 OR (aside IS NOT NULL AND partner_aside IS NOT NULL)")
            .selectExpr(
                "product_id AS product_a",
                "partner AS product_b",
                "count",
                "least(aside, partner_aside).order_id AS order_id",
                "if(aside <=> least(aside, partner_aside), partner, product_id) AS product_id",
            )
        )
        # Both sides are reshuffled, here and in `_neighbours`, so Spark can split hot keys.
        joined = pairs.join(self._large_lines, ["order_id", "product_id"], "left")
        shared_orders = expr("count + int(size IS NOT NULL) AS shared_orders")
        return joined.select("product_a", "product_b", shared_orders).filter(
            "shared_orders > 1"
        )

    def _neighbours(self) -> DataFrame:
        """Count each product's neighbours in large orders plus those found only in small orders.

        Products with the same set of large orders co-occur with the same products in them, so only
        one representative (`leader`) per group is paired in large orders.
        """
        product_groups = self._twins()
        leaders = product_groups.filter("product_id = leader").select(
            "product_id", "members"
        )
        lines = lookup_join(
            self._large_lines, leaders, "product_id", self._hot_products, "inner"
        )
        lines = lines.drop("size", "open_size")
        for name, value in (("size", lit(1)), ("open_size", expr("int(is_open)"))):
            lines = materialize(
                with_group_total(lines, "order_id", value, name, self._hot_orders)
            )
        large_order_partners = self._large_lines.selectExpr(
            "order_id", "product_id AS partner"
        )

        def drop_excluded_order_pairs(pairs: DataFrame) -> DataFrame:
            distinct_pairs = pairs.select(
                "product_id", "partner", "aside.order_id"
            ).distinct()
            candidates = distinct_pairs.filter("product_id != partner")
            return candidates.join(
                large_order_partners, ["order_id", "partner"], "left_anti"
            ).drop("order_id")

        large_pairs = self._pair(
            lines.filter("is_open"), lines.filter("open_size > 0"), "size"
        )
        large_pairs = materialize(
            drop_excluded_order_pairs(large_pairs).select("product_id", "partner")
        )
        leader_degrees = (
            large_pairs.join(leaders.toDF("partner", "members"), "partner")
            .select("product_id", "members")
            .union(
                lines.filter("NOT is_open").selectExpr("product_id", "aside.size - 1")
            )
            .groupBy(col("product_id").alias("leader"))
            .agg(F.sum("members").alias("others"))
        )

        small_lines = self._marked.filter(col("size") <= self._large)
        small_pairs = drop_excluded_order_pairs(
            self._pair(small_lines, small_lines, "size")
        )
        for join_key, leader_col in (
            ("product_id", "leader"),
            ("partner", "partner_leader"),
        ):
            leader_lookup = product_groups.select(
                col("product_id").alias(join_key), col("leader").alias(leader_col)
            )
            small_pairs = small_pairs.join(leader_lookup, join_key, "left")
        leader_keys = ["leader", "partner_leader"]
        small_only_pairs = small_pairs.join(
            large_pairs.toDF(*leader_keys), leader_keys, "left_anti"
        )
        return (
            lookup_join(
                product_groups,
                leader_degrees,
                "leader",
                HotKeys(product_groups, "leader"),
            )
            .select("product_id", "others")
            .union(small_only_pairs.selectExpr("product_id", "1L"))
            .groupBy("product_id")
            .agg(F.sum("others").alias("neighbours"))
        )

    def _twins(self) -> DataFrame:
        """Group the products of large orders by the set of large orders they appear in.

        Returns each product with its group's representative (`leader`) and size (`members`).
        """
        fingerprint = array(
            *(bit_xor(xxhash64(lit(seed), "order_id")) for seed in (1, 2))
        )
        products = self._large_lines.groupBy("product_id").agg(fingerprint.alias("set"))
        products = materialize(products)
        groups = products.groupBy("set").agg(
            F.min("product_id").alias("leader"), count("*").alias("members")
        )
        return materialize(products.join(materialize(groups), "set").drop("set"))

    def _pair(
        self, open_lines: DataFrame, partners: DataFrame, partner_size_col: str
    ) -> DataFrame:
        """Pair each open line with every `partner` line of the same order using a tiled join."""

        def assign_tile(size_col: str) -> str:
            return f"pmod(xxhash64(product_id), ceil({size_col} / {self._tile}))"

        def explode_tiles(size_col: str) -> str:
            return f"explode(sequence(0, ceil({size_col} / {self._tile}) - 1))"

        left = open_lines.selectExpr(
            "order_id",
            "product_id",
            "aside",
            f"{assign_tile('open_size')} AS tile_row",
            f"{explode_tiles(partner_size_col)} AS tile_column",
        )
        right = partners.selectExpr(
            "order_id",
            "product_id AS partner",
            "aside AS partner_aside",
            f"{explode_tiles('open_size')} AS tile_row",
            f"{assign_tile(partner_size_col)} AS tile_column",
        )
        return left.join(right, ["order_id", "tile_row", "tile_column"])

    @cached_property
    def _large_lines(self) -> DataFrame:
        """The lines of large orders, with the columns described in `_marked`."""
        large_lines = self.lines.filter(col("size") > self._large)
        largest_orders = large_lines.groupBy("product_id").agg(
            expr("max(struct(size, order_id)) AS aside")
        )
        flagged = lookup_join(
            large_lines, largest_orders, "product_id", self._hot_products
        )
        flagged = flagged.withColumn("is_open", expr("order_id != aside.order_id"))
        is_open = col("is_open").cast("int")
        return materialize(
            with_group_total(
                flagged, "order_id", is_open, "open_size", self._hot_orders
            )
        )

    @cached_property
    def _marked(self) -> DataFrame:
        """The lines of multi-product orders, annotated for pair generation.

        `aside` is the product's excluded order, if any; `is_open` is true unless the line belongs
        to that order; `open_size` is the number of open lines in the line's order.
        """
        excluded_orders = self._large_lines.filter("NOT is_open").select(
            "product_id", "aside"
        )
        small_lines = self.lines.filter(col("size").between(2, self._large))
        small_lines = lookup_join(
            small_lines, excluded_orders, "product_id", self._hot_products
        )
        return self._large_lines.unionByName(
            small_lines.selectExpr("*", "true AS is_open", "size AS open_size")
        )
