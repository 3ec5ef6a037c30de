"""The three classifier types, their common interface, and the model store."""

from newsift.models.base import Classifier
from newsift.models.sequence import SequenceClassifier
from newsift.models.store import BERT, GLOVE, MODEL_NAMES, TFIDF, ModelStore
from newsift.models.tfidf import TfidfClassifier
from newsift.models.word_vector import WordVectorClassifier

__all__ = [
    "BERT",
    "GLOVE",
    "MODEL_NAMES",
    "TFIDF",
    "Classifier",
    "ModelStore",
    "SequenceClassifier",
    "TfidfClassifier",
    "WordVectorClassifier",
]
