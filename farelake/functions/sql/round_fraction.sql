-- Expression: `fraction`, a list of a decimal and a count, to two places, halves away from zero.
sign(fraction[1]) * (((abs(fraction[1]) * 2000000)::HUGEINT + fraction[2]::HUGEINT * 10000)
                     // nullif(fraction[2]::HUGEINT * 20000, 0)) / 100
