"""DataFrame operators: registry, metrics, training, gate, stored models and stream events."""
