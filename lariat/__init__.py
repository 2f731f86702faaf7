"""Sparse linear regression on wide data with PySpark."""

from lariat.operators.matrix import LabeledMatrix
from lariat.operators.models import ModelSet
from lariat.operators.scoring import predict, residuals
from lariat.sources.model_store import load_model
from lariat.training.estimators import Fit, fit, fit_elastic_net, fit_lasso, fit_ridge
from lariat.training.optimizer import NotConvergedError
from lariat.training.penalties import ElasticNet, GroupLasso

__all__ = [
    "ElasticNet",
    "Fit",
    "GroupLasso",
    "LabeledMatrix",
    "ModelSet",
    "NotConvergedError",
    "fit",
    "fit_elastic_net",
    "fit_lasso",
    "fit_ridge",
    "load_model",
    "predict",
    "residuals",
]
