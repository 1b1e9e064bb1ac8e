"""Jobs for the gene study: classify tumour outcomes, select genes and cluster samples."""
