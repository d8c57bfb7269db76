"""PII detection using weak supervision, with no hand-labelled examples.

Strict patterns match high-confidence spans. Looser patterns generate more candidates, on which regex, gazetteer and
context labellers vote. Expectation-maximisation estimates each labeller's reliability from their agreement, and the
resulting soft labels are used to train the final classifier.
"""
