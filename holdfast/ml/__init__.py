"""Machine learning: pipeline stages, classifiers, hyperparameter search and model explanations."""
