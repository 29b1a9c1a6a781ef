"""Models trained on the retailer's own catalogue to replace or complement the pretrained text model."""
