"""Preparing text collections for language-model training: cleaning, de-duplication,
decontamination, classification and tokenising, each as a Spark job over whole tables."""
