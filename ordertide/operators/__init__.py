"""DataFrame-to-DataFrame operators over topic records, order rows and documents."""
