"""Detect and redact personally identifiable information (PII).

``rules`` detects PII whose format can be validated, and ``candidates`` generates candidate spans for
other possible PII. ``selection`` trains a classifier for those candidates on annotated texts or on
synthetic data from ``examples``. ``redaction`` applies the rules and the classifier to a corpus.
"""
