"""DataFrame transformations that make up the cost model; ``model.FreightModel`` wires them together."""
