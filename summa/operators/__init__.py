"""DataFrame → DataFrame operators: tokenizers, aggregations, sinks, graph and similarity joins."""
