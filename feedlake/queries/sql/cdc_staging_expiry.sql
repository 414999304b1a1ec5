-- uses cdc_retention
