"""Report operators: lazy ``DataFrame -> DataFrame`` functions over the facts.

* :mod:`.inventory` – stock figures over the stock fact
* :mod:`.delivery` – delivery figures over the order fact
* :mod:`.finance` – sales and profit
* :mod:`.freight` – freight cost, modes, carriers, routes and hubs
* :mod:`.supplier` – supplier scorecards and summaries
* :mod:`.executive` – one-row summaries, targets, risks and leaders
* :mod:`.sums` – order rows added up once for many reports
* :mod:`.selection` – slicer selections, slicer choices and drill-down
"""
