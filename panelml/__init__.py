"""panelml: classify entities (such as card customers) from their repeated records on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and batch / streaming jobs:
label joins, repeatable stratified splits and samples, per-entity rollups, feature
indexing and scaling, MLlib classifier tuning, scoring, majority voting and quality
reports. Column roles come from a :class:`~panelml.spec.PanelSpec`, so nothing is tied to
one schema.
"""

from panelml.spec import PanelSpec

__all__ = ["PanelSpec"]
