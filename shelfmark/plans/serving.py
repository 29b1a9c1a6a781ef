"""Batch refresh, streaming and ad hoc matching that share one text model to keep their scores consistent."""

from functools import cached_property

from pyspark.sql import DataFrame

from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.plans.assignment import best_categories
from shelfmark.plans.refresh import Refresh
from shelfmark.settings import RunSettings
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.products import Products
from shelfmark.sources.stores import Store
from shelfmark.sources.text_model import TextModel
from shelfmark.streaming.jobs import StreamJobs


class Matcher:
    """Apply a text model to the product tables in ``inputs``.

    The embedding type and norm come from the model. All other options, such as the threshold, come from ``settings``.
    """

    def __init__(self, model: TextModel, settings: RunSettings, inputs: Store) -> None:
        self.model = model
        self.settings = settings.but(embed_type=model.embed_type, norm_p=model.norm_p)
        self.products = Products(inputs, settings.taxonomy, settings.desc_type)

    @staticmethod
    def load(model_folder: str, settings: RunSettings, inputs: Store) -> "Matcher":
        """Create a matcher from a saved model. ``inputs`` only needs to contain the two product tables."""
        return Matcher(TextModel.load(inputs.spark, model_folder), settings, inputs)

    def refresh(self, outputs: Outputs) -> Refresh:
        return Refresh(self.settings, self.products.store, outputs, model=self.model)

    def streams(self, landing_folder: str, output_folder: str) -> StreamJobs:
        return StreamJobs(
            self.settings,
            self.products.store,
            landing_folder,
            output_folder,
            self.model,
        )

    def best_categories(self, unlabelled: DataFrame | None = None) -> DataFrame:
        """Return each product's best match and its leaf, if it meets the threshold. Defaults to all unlabelled rows."""
        queries = self.products.unlabelled if unlabelled is None else unlabelled
        return best_categories(
            queries, self.products.filed, self._vectoriser, self.settings.threshold
        )

    @cached_property
    def _vectoriser(self) -> Vectoriser:
        return vectoriser_for(self.model)
