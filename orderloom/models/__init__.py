"""Models of shipment history: late risk, delivery time, outcome probabilities, status aliases."""
