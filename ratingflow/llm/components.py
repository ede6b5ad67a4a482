"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """The least member of the component of every linked node, as (``node``, ``component``).

    ``links`` has (``a``, ``b``) of comparable values.  Each round gives every
    node the least label among its neighbours and then that label's own label,
    so that chains shorten by doubling.  Rounds are cut off with checkpoints
    in the shared folder; only a count reaches the driver.  Sums over a
    node with very many links start in the tasks that hold them.  After a given
    number of ``rounds``, nodes of one label are in one component, which may still have several.
    """
    edges = links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while rounds is None or rounds > 0:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("jumped"))
        after = lower.join(jump, "to").select("node", F.least("to", "jumped").alias("component"), (F.least("to", "jumped") < F.col("was")).alias("changed")).checkpoint()
        labels = after.select("node", "component")
        if not after.where("changed").limit(1).count():
            break
        rounds = None if rounds is None else rounds - 1
    return labels


class Classes:
    """Classes that grow as links are found, without keeping every link.

    A link counts by the classes of its ends, once for each pair of classes, so many links
    inside a group cost no more than one.  ``labels`` has the class of every linked node so far,
    named by its least member, and ``links`` those between classes that aren't joined yet.
    """

    def __init__(self):
        self.labels: DataFrame | None = None
        self.links: DataFrame | None = None

    def _between(self, links: DataFrame, labels: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            named = labels.select(F.col("node").alias(end), F.col("component").alias("class"))
            links = links.join(named, end, "left").withColumn(end, F.coalesce("class", end)).drop("class")
        return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def add(self, links: DataFrame, rounds: int | None = None) -> DataFrame:
        """Take in links and return the labels; after a number of ``rounds``, some linked classes may still be apart."""
        links = links.select("a", "b")
        if self.labels is not None:
            links = self._between(links, self.labels).union(self.links)
        step = connected_components(links, rounds)
        if self.labels is None:
            self.labels = step
        else:
            further = step.select(F.col("node").alias("component"), F.col("component").alias("joined"))
            moved = self.labels.join(further, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
            self.labels = moved.union(step.join(self.labels, "node", "left_anti").select("node", "component")).checkpoint()
        self.links = self._between(links, step).checkpoint()
        return self.labels
